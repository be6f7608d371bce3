"""Training examples for the secret tagger. They are synthetic because real secrets cannot be stored for training.

Random credentials and similar-looking non-secret strings (decoys) are injected into excerpts of the corpus to scan.
"""

import string
from random import Random

Span = tuple[int, int]

_HEX = string.digits + "abcdef"
_BASE62 = string.ascii_letters + string.digits

# Credential variable names, non-credential variable names, and assignment templates.
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "passphrase",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
    "private_key",
    "client_secret",
    "auth_token",
    "credentials",
    "db_password",
)
_NON_SECRET_NAMES = (
    "id",
    "name",
    "user",
    "host",
    "port",
    "version",
    "path",
    "request_id",
    "timeout",
    "color",
    "title",
)
_ASSIGNMENT_TEMPLATES = (
    '{name} = "{value}"',
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "{name} = '{value}'",
    "export {name}={value}",
    "--{name} {value}",
)
# Placeholder values used in place of a real credential.
_PLACEHOLDERS = (
    "None",
    "null",
    "<hidden>",
    "${SECRET}",
    "********",
    "required",
    "getenv(name)",
    "self.token",
    "TODO",
)
# Provider-specific API key prefixes.
_KEY_PREFIXES = ("ghp_", "sk-", "sk_live_", "xoxb-", "AIza", "glpat-", "hf_", "npm_")


def inject_secret_or_decoy(excerpt: str, rng: Random) -> tuple[str, list[Span]]:
    """Insert a secret or a decoy at a random word boundary. Return the text and the secret's span, if any."""
    if rng.random() < 0.45:
        template, value = _random_secret(rng)
    else:
        template, value = _random_decoy(rng), ""
    words = excerpt.split(" ")
    insert_index = rng.randint(0, len(words))
    prefix, _, suffix = template.partition("{value}")
    leading_text = " ".join([*words[:insert_index], prefix])
    spans = [(len(leading_text), len(leading_text) + len(value))] if value else []
    return leading_text + value + " ".join([suffix, *words[insert_index:]]), spans


def _random_string(rng: Random, alphabet: str, *lengths: int, joiner: str = "") -> str:
    return joiner.join("".join(rng.choices(alphabet, k=length)) for length in lengths)


def _random_assignment_template(rng: Random, names: tuple[str, ...]) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).replace(
        "{name}", rng.choice([name, name, name.upper()])
    )


def _random_secret(rng: Random) -> tuple[str, str]:
    """Return a ``{value}`` template and its secret. Keys can appear alone, but passwords need identifying context."""
    length = rng.randint(20, 48)
    if rng.random() < 0.3:
        password = _random_string(rng, _BASE62 + string.digits, rng.randint(8, 16))
        templates = [_random_assignment_template(rng, _SECRET_NAMES)] * 5 + [
            "postgres://admin:{value}@db.example.org/main"
        ]
        return rng.choice(templates), password
    keys = (
        _random_string(rng, rng.choice([_HEX, _HEX.upper()]), rng.choice([32, 40, 64])),
        _random_string(rng, _BASE62, length),
        _random_string(rng, _BASE62 + "+/", length) + rng.choice(["", "=", "=="]),
        _random_string(rng, _BASE62 + "-_", length),
        "AKIA" + _random_string(rng, string.ascii_uppercase + string.digits, 16),
        rng.choice(_KEY_PREFIXES) + _random_string(rng, _BASE62, length),
        "eyJ" + _random_string(rng, _BASE62, 17, length, 43, joiner="."),
    )
    templates = (
        [_random_assignment_template(rng, _SECRET_NAMES)] * 3
        + ["{value}"] * 2
        + ["{value}.", "Authorization: Bearer {value}"]
    )
    return rng.choice(templates), rng.choice(keys)


def _random_decoy(rng: Random) -> str:
    words = rng.sample(_NON_SECRET_NAMES + _SECRET_NAMES, 3)
    number = rng.randint(1, 255)
    non_secret_values = (
        f"{words[0]}.{number}@mail{number % 10}.example.com",
        ".".join(str(rng.randint(0, 255)) for _ in range(rng.choice([2, 3, 4, 4]))),
        "+1 ({}) {}-{}".format(
            *_random_string(rng, string.digits, 3, 3, 4, joiner=" ").split()
        ),
        _random_string(rng, string.digits, 4, 2, 2, joiner="-"),
        _random_string(rng, string.digits, rng.randint(1, 12)),
        _random_string(rng, _HEX, 8, 4, 4, 4, 12, joiner="-"),
        _random_string(rng, _HEX, rng.randint(6, 8)),
        f"https://www.example.org/{words[0]}/{number}.html?page={number % 9}",
        "/usr/share/" + "/".join(words),
        "get" + "".join(word.title() for word in words).replace("_", ""),
        "_".join(words).upper(),
    )
    decoys = [rng.choice(non_secret_values)] * 3 + [
        _random_assignment_template(rng, _NON_SECRET_NAMES).replace(
            "{value}", rng.choice(non_secret_values)
        ),
        _random_assignment_template(rng, _SECRET_NAMES).replace(
            "{value}", rng.choice(_PLACEHOLDERS)
        ),
        rng.choice(_SECRET_NAMES),
    ]
    return rng.choice(decoys)
