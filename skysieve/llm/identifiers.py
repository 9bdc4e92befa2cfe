"""Extract seed and candidate identifiers from text for PII detection."""

import re
import sys
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skysieve.llm.texts import (
    binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    parent_indices,
    run_starts,
)

SEED_KINDS = ("email", "ip", "card", "phone")
# Kind assigned to candidates, which count as PII only if labelled or accepted by bootstrapping.
LEARNED_KIND = "identifier"

# The email regex also consumes a local part with no domain, and the IP regex is anchored to the
# start of a digit run. They find the same matches as naive patterns without rescanning long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)?")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A candidate is an uncommon alphanumeric token, optionally with single separators inside.
_INNER_MARKS = "-._/:@+"
_LETTER_OR_DIGIT, _MARK = 1, 2
# Tokens with at least this length and digit count are candidates at any document frequency.
_NUMBERED_LENGTH, _NUMBERED_DIGITS = 7, 4
_DIGIT_OR_AT = re.compile("[0-9@]")
_CONTEXT_WINDOW_CHARS = 48
# Labels that precede a credential or a personal ID number.
_SENSITIVE_LABEL = re.compile(
    r"(?i)(?<![a-z])(?:api.?key|iban|passport|password|secret|ssn|token)(\W{1,5})\Z"
)
_ASSIGNMENT = re.compile("[:=]")


class Mention(NamedTuple):
    """A span of code points, end exclusive."""

    start: int
    end: int
    kind: str


class Tokens:
    """Arrow-backed tokens from a batch of valid UTF-8 texts, extracted in one vectorized pass."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = flatten_to_bytes(texts, b"\n")
        classes = _byte_classes(data)
        in_token = classes == _LETTER_OR_DIGIT
        in_token[1:-1] |= (classes[1:-1] == _MARK) & in_token[:-2] & in_token[2:]
        self._spans = np.flatnonzero(np.diff(in_token, prepend=False)).reshape(-1, 2)
        starts, ends = self._spans.T
        self._text_offsets = text_offsets
        self._offsets = np.searchsorted(starts, text_offsets)
        self._continuations = np.flatnonzero((data & 0xC0) == 0x80)
        raw_tokens = binary_array(data[in_token], sizes_to_offsets(ends - starts))
        self._lowered = _lowered(raw_tokens.view(pa.large_string()))

    def vocabulary(self) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return each text's distinct lowercase tokens as parallel (text index, token) arrays."""
        dict_encoded = self._lowered.cast(pa.string()).dictionary_encode()
        vocab_size = len(dict_encoded.dictionary)
        pair_keys = np.sort(
            parent_indices(np.diff(self._offsets)) * vocab_size
            + dict_encoded.indices.to_numpy()
        )
        text_indices, token_ids = np.divmod(
            pair_keys[run_starts(pair_keys)], vocab_size
        )
        return text_indices, pa.DictionaryArray.from_arrays(
            token_ids, dict_encoded.dictionary
        )

    def uncommon(self, common_tokens: pa.Array) -> Iterator[list[Mention]]:
        """For each text, yield the tokens whose lowercase form is not in ``common_tokens``."""
        is_common = pc.is_in(self._lowered, common_tokens).to_numpy(
            zero_copy_only=False
        )
        uncommon_idx = np.flatnonzero(~is_common)
        offsets = np.searchsorted(uncommon_idx, self._offsets)
        text_starts = self._in_code_points(self._text_offsets[:-1]).repeat(
            np.diff(offsets)
        )
        spans = self._in_code_points(self._spans[uncommon_idx]) - text_starts[:, None]
        for lo, hi in pairwise(offsets.tolist()):
            yield [
                Mention(start, end, LEARNED_KIND)
                for start, end in spans[lo:hi].tolist()
            ]

    def _in_code_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(self._continuations, byte_offsets)


def _lowered(tokens: pa.Array) -> pa.Array:
    """Lowercase tokens with ``str.lower`` semantics, which differ from Arrow's for non-ASCII."""
    is_non_ascii = pc.invert(pc.string_is_ascii(tokens))
    if not is_non_ascii.true_count:
        return pc.ascii_lower(tokens)
    non_ascii = tokens.filter(is_non_ascii).dictionary_encode()
    lowercase = pa.array(
        [*map(str.lower, non_ascii.dictionary.to_pylist())], tokens.type
    )
    return pc.replace_with_mask(
        pc.ascii_lower(tokens), is_non_ascii, lowercase.take(non_ascii.indices)
    )


def _byte_classes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    char_classes = _character_classes()
    classes = np.frombuffer(bytearray(data).translate(char_classes[:256]), np.uint8)
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    byte_lengths = np.diff(np.flatnonzero(non_ascii >= 0xC0), append=len(non_ascii))
    classes[is_non_ascii] = char_classes[code_points].repeat(byte_lengths)
    return classes


@cache
def _character_classes() -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    classes = np.zeros(len(characters), np.uint8)
    classes[np.strings.isalnum(characters)] = _LETTER_OR_DIGIT
    classes[[*map(ord, _INNER_MARKS)]] = _MARK
    return classes


def is_numeric_identifier(token: str) -> bool:
    """Check if a token has the length and digit count of a serial or account number."""
    return (
        len(token) >= _NUMBERED_LENGTH
        and len(_extract_digits(token)) >= _NUMBERED_DIGITS
    )


def find_mentions(text: str, candidates: list[Mention]) -> list[Mention]:
    """Return seeds and the candidates that don't overlap them, excluding unlabelled plain words."""
    seeds = [*find_seed_mentions(text)]
    has_assignment = bool(_ASSIGNMENT.search(text))
    return seeds + [
        mention
        for mention in _exclude_seed_overlaps(text, seeds, candidates)
        if not is_word(text, mention) or (has_assignment and is_seed(text, mention))
    ]


def find_word_mentions(text: str, candidates: list[Mention]) -> list[Mention]:
    """Return the alphabetic candidates that don't overlap a seed."""
    words = [mention for mention in candidates if is_word(text, mention)]
    return (
        _exclude_seed_overlaps(text, [*find_seed_mentions(text)], words)
        if words
        else []
    )


def _exclude_seed_overlaps(
    text: str, seeds: list[Mention], candidates: list[Mention]
) -> list[Mention]:
    if not seeds:
        return candidates
    seed_mask = bytearray(len(text))
    for start, end, _ in seeds:
        seed_mask[start:end] = b"\1" * (end - start)
    return [
        mention
        for mention in candidates
        if seed_mask.find(1, mention.start, mention.end) < 0
    ]


def find_seed_mentions(text: str) -> Iterator[Mention]:
    """Yield the leftmost non-overlapping matches of each seed kind that pass validation."""
    if not any(map(text.__contains__, "0123456789@")):
        return
    if "@" in text:
        yield from (
            Mention(*match.span(), "email")
            for match in _EMAIL.finditer(text)
            if match[1]
        )
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                yield Mention(*match.span(), kind)


def is_word(text: str, mention: Mention) -> bool:
    """Check if a mention contains only letters."""
    return text[mention.start : mention.end].isalpha()


def is_seed(text: str, mention: Mention) -> bool:
    """Check if a mention is a bootstrap seed, based on its format or a preceding label.

    A label before a plain word needs ``:`` or ``=``, to avoid matching prose like "secret garden".
    """
    if mention.kind != LEARNED_KIND:
        return True
    label = _SENSITIVE_LABEL.search(
        text, max(mention.start - _CONTEXT_WINDOW_CHARS, 0), mention.start
    )
    return bool(label and (not is_word(text, mention) or _ASSIGNMENT.search(label[1])))


def extract_patterns(text: str, mention: Mention) -> list[str]:
    """Return a mention's lexical patterns: its context patterns and its token shape."""
    return [
        *extract_context_patterns(text, mention),
        f"<{_token_shape(text[mention.start : mention.end])}>",
    ]


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return patterns built from the words surrounding a mention."""
    start, end, _ = mention
    before = _tokenize_context(
        text[max(start - _CONTEXT_WINDOW_CHARS, 0) : start].rpartition("\n")[2]
    )[-2:]
    after = _tokenize_context(
        text[end : end + _CONTEXT_WINDOW_CHARS].partition("\n")[0]
    )[:2]
    patterns = {f"{before[-1]} _", f"{' '.join(before)} _"} if before else set()
    if after:
        patterns |= {" ".join([*before[-1:], "_", after[0]]), f"_ {' '.join(after)}"}
    return sorted(patterns)


def _tokenize_context(context: str) -> list[str]:
    if _DIGIT_OR_AT.search(context):
        context = re.sub(r"\S*[0-9@]\S*", "#", context)
    return context.lower().split()


def _token_shape(value: str) -> str:
    """Replace each run of letters with ``a`` and each run of digits with its length."""
    return re.sub(
        "[0-9]+", lambda match: str(len(match[0])), re.sub(r"[^\W\d_]+", "a", value)
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    doubled = "".join(str(2 * int(digit)) for digit in digits[1::2])
    return sum(map(int, digits[0::2] + doubled)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15
