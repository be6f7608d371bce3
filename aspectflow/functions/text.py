"""Text normalisation and tokenisation for raw reviews.

*Words* are the maximal runs of alphabet letters in the lowercased text. *Tokens* are the words after slang
replacement and then stopword removal. No Unicode normalisation is applied, so a decomposed accent splits its word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aspectflow.functions.lexicon import VIETNAMESE, Lexicon


def _letter_class(alphabet: str) -> str:
    """Build a regex character class that matches the alphabet in lowercase text.

    Java uses a lookup table for Latin-1 characters but tests all others sequentially. Merging those into ranges that
    span the uppercase letters between them, which cannot occur in lowercase text, makes matching Vietnamese several
    times faster.
    """
    spans: list[list[int]] = []
    for code_point in sorted(
        {ord(letter) for letter in alphabet if ord(letter) > 0xFF}
    ):
        if spans and all(
            chr(other).lower() != chr(other)
            for other in range(spans[-1][1] + 1, code_point)
        ):
            spans[-1][1] = code_point
        else:
            spans.append([code_point, code_point])

    def format_ranges(ranges: list[list[int]]) -> str:
        return "".join(rf"\x{{{first:x}}}-\x{{{last:x}}}" for first, last in ranges)

    latin1 = "".join(
        rf"\x{ord(letter):02x}" for letter in alphabet if ord(letter) <= 0xFF
    )
    non_latin1 = (
        f"{format_ranges([[spans[0][0], spans[-1][1]]])}&&[{format_ranges(spans[::-1])}]"
        if spans
        else ""
    )
    return "[" + "".join(f"[{part}]" for part in (latin1, non_latin1) if part) + "]"


def lowercase_text(text: Column | str) -> Column:
    """Lowercase text using full Unicode case mapping, treating null as an empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def replace_non_letters(
    lowercased: Column | str, lexicon: Lexicon = VIETNAMESE
) -> Column:
    """Replace each character outside the alphabet with a space. Expects lowercase text."""
    return F.regexp_replace(lowercased, f"[^{_letter_class(lexicon.alphabet)}]", " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace and trim both ends."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def tokenize(text: Column | str) -> Column:
    """Split already normalised text on whitespace. Blank text returns an empty array."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def words(text: Column | str, lexicon: Lexicon = VIETNAMESE) -> Column:
    """Extract words in order; same as ``lowercase_text``, ``replace_non_letters`` and ``tokenize`` in one regex pass."""
    return F.regexp_extract_all(
        lowercase_text(text), F.lit(f"{_letter_class(lexicon.alphabet)}+"), 0
    )


def replace_slang_word(word: Column, lexicon: Lexicon = VIETNAMESE) -> Column:
    """Return the replacement for a slang word, or the word unchanged if it has none."""
    if not lexicon.slang:
        return word
    entries = "\n".join(
        f"{spelling} {replacement}" for spelling, replacement in lexicon.slang.items()
    )
    replacements = F.str_to_map(F.lit(entries), F.lit("\n"), F.lit(" "))
    # Spark map lookups are linear scans, so check hash set membership first to skip them for non-slang words.
    return F.when(word.isin(*lexicon.slang), replacements[word]).otherwise(word)


def expand_slang(words_col: Column | str, lexicon: Lexicon = VIETNAMESE) -> Column:
    """Replace whole slang words in a single pass; replacements are not expanded recursively."""
    return F.transform(words_col, lambda word: replace_slang_word(word, lexicon))


def drop_stopwords(words_col: Column | str, lexicon: Lexicon = VIETNAMESE) -> Column:
    """Remove stopwords, preserving order and duplicates among the remaining words."""
    return F.filter(words_col, lambda word: ~word.isin(list(lexicon.stopwords)))


def tokens(text: Column | str, lexicon: Lexicon = VIETNAMESE) -> Column:
    """Extract tokens from raw text. The result is never null."""
    return drop_stopwords(expand_slang(words(text, lexicon), lexicon), lexicon)


def normalize_text(text: Column | str, lexicon: Lexicon = VIETNAMESE) -> Column:
    """Join the tokens with single spaces. Not idempotent: a second pass would split ``mọi_người``."""
    return F.array_join(tokens(text, lexicon), " ")


def word_pairs(tokens_col: str) -> Column:
    """Return the bigrams of the named token column, each as two tokens joined by a space."""
    bigram_count = F.greatest(F.size(tokens_col) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens_col, 1, bigram_count),
        F.slice(tokens_col, 2, bigram_count),
        lambda first, second: F.concat_ws(" ", first, second),
    )


def pad_sequence(ids: Column, length: int) -> Column:
    """Truncate or right-pad an array of token ids with 0 to exactly ``length``."""
    padding = F.array_repeat(F.lit(0).cast("bigint"), length)
    return F.slice(F.concat(ids.cast("array<bigint>"), padding), 1, length)
