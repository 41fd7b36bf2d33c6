"""Splits text where byte-level tokenizers always end a token.

A byte-level BPE tokenizer first cuts text with a pattern whose matches never
run from a character into white space after it. Cutting there ourselves gives
short pieces that are tokenized on their own with the same result, so each
distinct piece is tokenized once however often it occurs.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc

# Unicode white space, as the tokenizers' split pattern understands it.
WHITE = "\t-\r \x85\xa0  -     　"
# Above this letter, Unicode versions may disagree about what is a letter; the tokenizer's own splitter decides.
LAST_SURE_LETTER = "ɏ"
PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")

# What a text must not have to be split at its blanks and line ends alone: other white space, or two of them together.
UNEVEN = (
    r"\A[ \n]|[ \n][ \n]|[ \n]\z|\A\z|"
    r"[\t\x0B-\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A comma or full stop that ends a word, which is a token of its own there.
END_MARK = r"([A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{24F}])([,.])([ \n]|\z)"


def split_keys(text: str) -> list[str]:
    """The pieces of ``text`` as compact keys, in order; ``piece_of`` gives the text back.

    Most text has single blanks and line ends between words. There two plain
    splits are enough, and a word stands for itself with a blank before it.
    """
    words = text.split()
    parts = text.replace("\n", " \n").split(" ")
    if words and len(parts) == len(words) and sum(map(len, words)) + len(words) - 1 == len(text):
        parts[0] = " " + parts[0]
        return parts
    return [key_of(piece) for piece in PIECE.findall(text)]


def is_even(texts: pa.Array) -> pa.Array:
    """Which texts have words with nothing but single blanks and line ends between them."""
    return pc.fill_null(pc.invert(pc.match_substring_regex(texts, UNEVEN)), False)


def split_even(texts: pa.Array) -> tuple[list[str], pa.Array, pa.Array]:
    """The distinct keys of even texts, the place of each piece's key among them, and where each text's pieces begin."""
    # Even texts have no carriage return, so it can mark pieces without a blank before them: the first word, and
    # marks after words, which are split off so that a word is one piece with and without them.
    begun = pc.binary_join_element_wise(pa.scalar("\r", texts.type), texts, pa.scalar("", texts.type))
    begun = pc.replace_substring_regex(begun, END_MARK, "\\1 \r\\2\\3")
    parts = pc.split_pattern(pc.replace_substring(begun, "\n", " \n"), " ")
    pieces = parts.flatten().dictionary_encode()
    keys = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
    keys = [" " + key[1:] if key[0] == "\r" else key for key in keys]
    return keys, pieces.indices, parts.offsets


def key_of(piece: str) -> str:
    if piece[0] == "\n":
        return piece
    if piece[0] == " " and len(piece) > 1 and piece[1] not in " \n":
        return piece[1:]
    return " " + piece


def piece_of(key: str) -> str:
    """The text that a key stands for."""
    if key[0] == " ":
        return key[1:]
    return key if key[0] == "\n" else " " + key


def plain_word(key: str) -> str:
    """The word of a key that is letters and at most one full stop or comma, else an empty string.

    Such a piece is one pre-token for the word and one for the mark.
    """
    word = key[:-1] if key[-1] in ".," else key
    return word if word.isalpha() and max(word) <= LAST_SURE_LETTER else ""


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each of the 256 bytes.

    Printable bytes stand for themselves; the others take letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    letters, spare = [], 0x100
    for byte in range(256):
        if byte in printable:
            letters.append(chr(byte))
        else:
            letters.append(chr(spare))
            spare += 1
    return letters
