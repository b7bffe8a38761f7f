"""Fill-in-the-middle examples: a text cut into prefix, middle and suffix between whole words.

A unit is a run of ASCII letters or any other single code point, and cuts fall between units.
The UTF-8 bytes of a text form blocks of fixed size. A Fenwick tree holds the units and code
points that start in each block; a binary-lifting descent finds the block of the unit where a
part ends, and only that block is searched for the boundary itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.sources.tables import read_table

BLOCK_BYTES = 1 << 10
# Blocks whose bytes are classified at once; bounds the memory a long text takes beside itself.
SPAN_BLOCKS = 1 << 10
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Per cent of the texts that are cut, and of those cut the ones that begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
SEED = 1

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _starts(data: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of ``data[start:stop]`` begin a unit, and which begin a code point."""
    own = data[start:stop]
    letter = _LETTER[own]
    points = (own & 0xC0) != 0x80
    after_letter = np.r_[start > 0 and _LETTER[data[start - 1]], letter[:-1]]
    return points & ~(letter & after_letter), points


class TextIndex:
    """Fenwick tree over the blocks of a text, with columns for units and code points."""

    def __init__(self, text: bytes):
        self.data = np.frombuffer(text, dtype=np.uint8)
        counts = [np.zeros((0, 2), dtype=np.int64)]
        for start in range(0, len(self.data), BLOCK_BYTES * SPAN_BLOCKS):
            stop = min(start + BLOCK_BYTES * SPAN_BLOCKS, len(self.data))
            edges = np.arange(0, stop - start, BLOCK_BYTES)
            counts.append(np.stack([np.add.reduceat(s, edges, dtype=np.int64) for s in _starts(self.data, start, stop)], axis=1))
        before = np.cumsum(np.concatenate([[[0, 0]], *counts]), axis=0)
        self.units = int(before[-1, 0])
        # Node i covers the blocks up to i, as many as its lowest set bit says.
        node = np.arange(len(before))
        self.tree = before - before[node - (node & -node)]

    def boundary(self, units: int) -> tuple[int, int]:
        """Byte and code point at which the first ``units`` units end."""
        if units >= self.units:
            return len(self.data), self._points_from(len(self.tree) - 1)
        block, passed, points = 0, 0, 0
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if block + step < len(self.tree) and passed + self.tree[block + step, 0] <= units:
                block += step
                passed += int(self.tree[block, 0])
                points += int(self.tree[block, 1])
        start = block * BLOCK_BYTES
        begins, code_points = _starts(self.data, start, start + BLOCK_BYTES)
        place = int(np.flatnonzero(begins)[units - passed])
        return start + place, points + int(np.count_nonzero(code_points[:place]))

    def _points_from(self, node: int) -> int:
        total = 0
        while node:
            total += int(self.tree[node, 1])
            node -= node & -node
        return total


def _choices(doc_id: int | None, seed: int) -> list[int]:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def infilled(doc_id: int | None, text: str, seed: int = SEED) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, code points of the prefix, of the middle, output) of one text."""
    data = text.encode()
    index = TextIndex(data)
    first, second, whole, order = _choices(doc_id, seed)
    if not text or whole % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return index.units, "plain", None, None, text
    low, high = sorted((first % (index.units + 1), second % (index.units + 1)))
    (start, prefix_chars), (stop, until) = index.boundary(low), index.boundary(high)
    prefix, middle, suffix = (part.decode() for part in (data[:start], data[start:stop], data[stop:]))
    if order % 100 < SUFFIX_FIRST_PERCENT:
        form, output = "spm", f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    else:
        form, output = "psm", f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return index.units, form, prefix_chars, until - prefix_chars, output


def restored(output: Column, form: Column) -> Column:
    """The original text of an example: its parts hold no marks, so the marks separate them."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Every text as a fill-in-the-middle example.

    Columns: doc_id, n (units), form, prefix_chars, middle_chars, output. The cuts, the form and
    whether a text stays whole follow from a hash of the id, so reruns give the same examples
    and repeated ids share their choices. A text stays plain if it is empty or holds one of the
    marks. Null texts count as empty, rows without an id share one choice, an empty table gives
    no rows, and other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                made = [infilled(i, t or "", seed) for i, t in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())]
                columns = list(zip(*made))
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                                 ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def document_infills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with digests of the example and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, source_dir, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
