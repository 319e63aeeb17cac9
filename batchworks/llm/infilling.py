"""Fill-in-the-middle training examples, made by a pipeline of Arrow compute functions.

A text is cut at two random places into prefix, middle and suffix, and the middle is moved to the
end behind markers, so that a model learns to fill gaps. Prefix-suffix-middle (``psm``) and
suffix-prefix-middle (``spm``) orders are mixed, and some texts stay ``plain``.

All texts of a chunk go through the same steps together: they are split into lists of code points,
the lists are flattened with the number of their text, every code point gets its ordinal within the
text and from it a role, and each role's code points are gathered into lists again and joined. The
cuts depend on ``doc_id`` alone, so a rerun, or a task that Spark repeats, makes the same examples.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from batchworks.llm.texts import Chunk, add_columns


class Markers(NamedTuple):
    """What stands before each part. Texts that hold a marker stay plain."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _draws(ids: pa.Array, seed: int) -> np.ndarray:
    """Four random 32-bit numbers for each id, one row of them per draw."""
    names = (f"{seed}:{'' if i is None else i}".encode() for i in ids.to_pylist())
    digests = b"".join(hashlib.sha256(name).digest()[:16] for name in names)
    return np.frombuffer(digests, dtype=">u4").reshape(-1, 4).T.astype(np.int64)


def code_point_lists(chunk: Chunk) -> pa.ListArray:
    """Each text of the chunk as the list of its code points; no bytes are copied."""
    begins = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    offsets = np.append(begins, len(chunk.data)).astype(np.int32)
    points = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(chunk.data))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, chunk.starts).astype(np.int32)), points)


def _parts(units: pa.ListArray, first_cut: np.ndarray, second_cut: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of every text, cut before the given ordinals."""
    flat, parent = pc.list_flatten(units), pc.list_parent_indices(units)
    begins = units.offsets.to_numpy()
    place = pa.array(np.arange(len(flat)))
    ordinal = pc.subtract(place, pc.take(pa.array(begins[:-1].astype(np.int64)), parent))
    in_prefix = pc.less(ordinal, pc.take(pa.array(first_cut), parent))
    in_suffix = pc.greater_equal(ordinal, pc.take(pa.array(second_cut), parent))
    roles = [
        (in_prefix, first_cut),
        (pc.invert(pc.or_(in_prefix, in_suffix)), second_cut - first_cut),
        (in_suffix, np.diff(begins) - second_cut),
    ]
    parts = []
    for role, sizes in roles:
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        parts.append(pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(role)), ""))
    return parts


def fill_in_middle(
    docs: DataFrame, seed: int = 1, changed_percent: int = 90, spm_percent: int = 20, markers: Markers = Markers()
) -> DataFrame:
    """Turn ``changed_percent`` of the texts into fill-in-the-middle examples.

    Returns every row of ``docs`` with all its columns and adds ``n`` (code points of the text),
    ``form`` (``psm``, ``spm`` or ``plain``), ``prefix_chars`` and ``middle_chars`` (null if plain) and
    ``example``. A column of ``docs`` with such a name is replaced. Null texts count as empty; empty texts
    and those that hold a marker stay plain. Parts may be empty. Rows that share a ``doc_id`` are
    cut by the same numbers, and so are rows without one; an empty table gives an empty result.
    """

    def examples(chunk: Chunk) -> list[pa.Array]:
        units = code_point_lists(chunk)
        text = pc.fill_null(chunk.rows.column("text"), "")
        size = np.diff(units.offsets.to_numpy()).astype(np.int64)
        one, other, whether, order = _draws(chunk.rows.column("doc_id"), seed)
        one, other = one % (size + 1), other % (size + 1)
        first_cut, second_cut = np.minimum(one, other), np.maximum(one, other)
        prefix, middle, suffix = _parts(units, first_cut, second_cut)
        plain = pa.array((size == 0) | (whether % 100 >= changed_percent))
        for marker in markers:
            plain = pc.or_(plain, pc.match_substring(text, marker))
        psm = pc.binary_join_element_wise(markers.prefix, prefix, markers.suffix, suffix, markers.middle, middle, "")
        spm = pc.binary_join_element_wise(markers.suffix, suffix, markers.prefix, prefix, markers.middle, middle, "")
        swapped = pa.array(order % 100 < spm_percent)
        nothing = pa.scalar(None, pa.int64())
        return [
            pa.array(size),
            pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm")),
            pc.if_else(plain, nothing, pa.array(first_cut)),
            pc.if_else(plain, nothing, pa.array(second_cut - first_cut)),
            pc.if_else(plain, text, pc.if_else(swapped, spm, psm)),
        ]

    return add_columns(docs, "n long, form string, prefix_chars long, middle_chars long, example string", examples)


def restored_text(example: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that an example was made from."""

    def between(after: str, before: str) -> Column:
        return F.substring_index(F.substring_index(example, after, -1), before, 1)

    middle = F.substring_index(example, markers.middle, -1)
    psm = F.concat(between(markers.prefix, markers.suffix), middle, between(markers.suffix, markers.middle))
    spm = F.concat(between(markers.prefix, markers.middle), middle, between(markers.suffix, markers.prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(example)
