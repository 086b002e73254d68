"""Pre-tokenize text for a byte-level vocabulary, matching tiktoken's boundaries exactly.

Split patterns use the Unicode letter and number classes, which depend on the Unicode version each library was built
with. Characters that the `regex` module and tiktoken classify differently are therefore replaced before matching
with a placeholder that both libraries assign to tiktoken's class for the original character.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from dinelink.llm.vocabulary import SPLIT_PATTERN

# A caseless letter and a digit present in every Unicode version, and a private-use character that is in neither class.
_UNICODE_CLASS_PLACEHOLDERS = {
    r"\p{L}": "\N{HEBREW LETTER ALEF}",
    r"\p{N}": "\N{ARABIC-INDIC DIGIT ZERO}",
}
_NO_CLASS_PLACEHOLDER = chr(0xE000)


@dataclass(frozen=True)
class PreTokenizer:
    """A split pattern, with a placeholder for each code point that `regex` and tiktoken classify differently."""

    pattern: str
    stand_ins: dict[int, str]

    def split_all(self, texts: pa.Array) -> list[list[str]]:
        """Split each text into pre-tokens. Texts must be non-null."""
        split = regex.compile(self.pattern).findall
        return [
            self._split_with_stand_ins(text) if needs_placeholders else split(text)
            for text, needs_placeholders in zip(
                texts.to_pylist(), self._disputed(texts)
            )
        ]

    def _disputed(self, texts: pa.Array) -> list[bool]:
        if not self.stand_ins:
            return [False] * len(texts)
        return pc.match_substring_regex(
            texts, f"[{''.join(map(chr, self.stand_ins))}]"
        ).to_pylist()

    def _split_with_stand_ins(self, text: str) -> list[str]:
        matches = regex.finditer(self.pattern, text.translate(self.stand_ins))
        return [text[match.start() : match.end()] for match in matches]


@cache
def splitter_for(pattern: str = SPLIT_PATTERN) -> PreTokenizer:
    """Build a pre-tokenizer for a pattern without capturing groups.

    Compares how both libraries classify every character. The result is cached, so this runs once per pattern.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    regex_only, tiktoken_only = {}, {}
    for char_class, placeholder in _UNICODE_CLASS_PLACEHOLDERS.items():
        # An encoding skips text its pattern doesn't match, so a round trip keeps only the characters in the class.
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = set(encoding.decode(encoding.encode_ordinary(all_chars)))
        regex_chars = set(regex.findall(char_class, all_chars))
        regex_only |= dict.fromkeys(
            map(ord, sorted(regex_chars - tiktoken_chars)), _NO_CLASS_PLACEHOLDER
        )
        tiktoken_only |= dict.fromkeys(
            map(ord, sorted(tiktoken_chars - regex_chars)), placeholder
        )
    return PreTokenizer(regex.compile(pattern), regex_only | tiktoken_only)
