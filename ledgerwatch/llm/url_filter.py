"""Match URLs against wildcard rules, evaluating all rules at once in a bit-parallel automaton.

Each position of each pattern is one bit in an array of 64-bit words. For each byte of a URL, the
Shift-And step (Baeza-Yates and Gonnet, 1992) advances all active positions by one and masks out
those that don't match the byte; a wildcard is a position with a self-loop. There is no
backtracking, so matching time is linear in the URL length for any rule set.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    concat,
    lit,
    regexp_extract,
    struct,
)

from ledgerwatch.llm.columns import ascii_lower, with_struct_fields

VERDICTS = ("allow", "block")

# Limits the data sent to each task: the masks take 64 bytes per position, so 64 MB at most.
MAX_POSITIONS = 2**20

# URLs are matched in batches whose automaton states fit in this many words.
STATE_WORDS = 2**17

# Separates host from path in a canonical URL, since neither can contain it.
_SEPARATOR = "#"
_ANY_BYTE = [byte for byte in range(256) if byte != ord(_SEPARATOR)]
_UTF8_CONTINUATION_BYTES = list(range(0x80, 0xC0))
_UTF8_LEADING_BYTES = sorted(set(_ANY_BYTE) - set(_UTF8_CONTINUATION_BYTES))
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host, including its subdomains, and a path prefix.

    In both parts ``*`` matches any number of characters and ``?`` matches one. If several rules
    match a URL, precedence goes to the highest ``priority``, then the longest rule, then a block
    rule, then the rule listed first.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"A verdict is one of {VERDICTS}, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        """The rule as a glob pattern that matches a full canonical URL."""
        return f"*.{self.host.translate(_LOWER_CASE)}{_SEPARATOR}{self.path}*"


class ShiftAndAutomaton:
    """A multi-pattern matcher that finds the first glob to fully match a text."""

    def __init__(self, globs: Sequence[str]):
        position_count = sum(1 + len(glob.replace("*", "").encode()) for glob in globs)
        if position_count > MAX_POSITIONS:
            raise ValueError(
                f"Rules of over {MAX_POSITIONS} bytes need several filters in a row"
            )
        word_count = position_count // 64 + 1
        self._enters, self._stays = np.zeros((2, 256, word_count), np.uint64)
        self._initial, self._final = np.zeros((2, word_count), np.uint64)
        position, last_positions = -1, []

        def set_bit(masks: np.ndarray, *byte_values: list[int]) -> None:
            masks[(*byte_values, position // 64)] |= np.uint64(1 << position % 64)

        for glob in globs:
            # A start position has no incoming transition, so no bits leak from the previous pattern.
            position += 1
            set_bit(self._initial)
            for byte in glob.encode():
                if byte == ord("*"):
                    set_bit(self._stays, _ANY_BYTE)
                    continue
                position += 1
                if byte == ord("?"):
                    set_bit(self._enters, _UTF8_LEADING_BYTES)
                    set_bit(self._stays, _UTF8_CONTINUATION_BYTES)
                else:
                    set_bit(self._enters, [byte])
            set_bit(self._final)
            last_positions.append(position)
        self._last_positions = np.array(last_positions, np.int64)

    def first_matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the index of the first matching glob for each text, or -1 if none matches."""
        matches = np.full(len(texts), -1)
        longest_first = np.argsort([-len(text) for text in texts])
        batch_size = max(1, STATE_WORDS // len(self._initial))
        for start in range(0, len(texts), batch_size):
            indices = longest_first[start : start + batch_size]
            accepted = self._run([texts[index] for index in indices]) & self._final
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(indices)), word_index]
            position = 64 * word_index + np.bitwise_count(~bits & bits - np.uint64(1))
            matches[indices] = np.where(
                bits != 0, np.searchsorted(self._last_positions, position), -1
            )
        return matches

    def _run(self, texts_longest_first: list[bytes]) -> np.ndarray:
        data = np.frombuffer(b"".join(texts_longest_first), np.uint8)
        lengths = [len(text) for text in texts_longest_first]
        starts = np.cumsum([0, *lengths[:-1]])
        states = np.tile(self._initial, (len(lengths), 1))
        active_count = len(lengths)
        for offset in range(lengths[0]):
            while lengths[active_count - 1] <= offset:
                active_count -= 1
            state = states[:active_count]
            byte = data[starts[:active_count] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._enters[byte] | state & self._stays[byte]
        return states


def parse_host_and_path(url: Column | str) -> Column:
    """Parse the text after the first ``://`` into a struct of lowercase ``host`` and raw ``path``."""

    def extract_group(group: int) -> Column:
        return coalesce(regexp_extract(url, "://([^/?#]*)([^?#]*)", group), lit(""))

    return struct(
        ascii_lower(extract_group(1)).alias("host"), extract_group(2).alias("path")
    )


def apply_url_rules(
    df: DataFrame,
    rules: Sequence[UrlRule],
    *,
    default: str = "allow",
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` or null, and its ``verdict`` or the default.

    Existing columns with these names are overwritten. A URL that is null, empty or missing ``://``
    has an empty host and path. The query and fragment are ignored, and the rest is matched without
    truncation. Rows are evaluated independently, without a shuffle, so duplicate rows get the same
    result and empty input gives empty output.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default is one of {VERDICTS}, not {default!r}")
    sorted_rules = sorted(
        rules, key=lambda r: (-r.priority, -len(str(r)), r.verdict != "block")
    )
    automaton = ShiftAndAutomaton([rule.glob for rule in sorted_rules])
    outcomes = pa.StructArray.from_arrays(
        [
            pa.array([None, *map(str, sorted_rules)], pa.string()),
            pa.array([default, *(rule.verdict for rule in sorted_rules)]),
        ],
        ["rule", "verdict"],
    )

    @arrow_udf("rule string, verdict string")
    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        return outcomes.take(automaton.first_matches(canonical_urls.to_pylist()) + 1)

    canonical_url = concat(lit("."), "host", lit(_SEPARATOR), "path").cast("binary")
    parsed = with_struct_fields(df, parse_host_and_path(url_col), "host", "path")
    return with_struct_fields(parsed, match_rules(canonical_url), "rule", "verdict")
