"""Language settings for text normalisation."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Lexicon:
    """The lower-case alphabet, slang replacements and stopwords for a language."""

    alphabet: str
    slang: Mapping[str, str] = field(default_factory=dict)
    stopwords: Sequence[str] = ()

    def __post_init__(self) -> None:
        for text in (self.alphabet, *self.slang, *self.slang.values()):
            if text.split() != [text]:
                raise ValueError(
                    f"an alphabet or slang entry must be non-empty and free of white space: {text!r}"
                )
        object.__setattr__(self, "stopwords", tuple(dict.fromkeys(self.stopwords)))


# Precomposed Vietnamese letters, grouped by base letter.
_VIETNAMESE_LETTERS = (
    "àáảãạ ăằắẳẵặ âầấẩẫậ đ èéẻẽẹ êềếểễệ ìíỉĩị òóỏõọ ôồốổỗộ ơờớởỡợ ùúủũụ ưừứửữự ỳýỷỹỵ"
)

# Maps each standard word to its space-separated slang spellings.
_VIETNAMESE_SLANG = {
    "không": "hok hong k kh ko",
    "ổn": "ok oke oki okie",
    "mình": "mik mk",
    "thích": "thik thjk",
    "hôm": "hum",
    "mới": "ms",
    "trước": "trc",
    "sau": "sau",
    "mọi_người": "mn",
    "như_thế_nào": "ntn",
    "được": "dc dcmm đc",
    "quá": "qa qaá",
    "gì": "j",
    "với": "vs",
    "cũng": "cx",
}

# Function words that carry no sentiment. The negator "không" is deliberately excluded.
_VIETNAMESE_STOPWORDS = """
    à ạ ai bạn các cho chứ có của cũng đã đi đó được gì ha khi là lại luôn một nào này nha nhé nhỉ như những
    ở ơi quá ra rồi sẽ thật thì thôi tôi trong và vậy về với
"""

VIETNAMESE = Lexicon(
    alphabet=string.ascii_lowercase + _VIETNAMESE_LETTERS.replace(" ", ""),
    slang={
        spelling: word
        for word, spellings in _VIETNAMESE_SLANG.items()
        for spelling in spellings.split()
    },
    stopwords=_VIETNAMESE_STOPWORDS.split(),
)
