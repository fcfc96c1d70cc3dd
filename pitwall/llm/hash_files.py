"""Sorted hash arrays in files that workers map into memory.

A table is split into parts by the leading bits of its 64-bit keys.  A part's first file holds
its keys in ascending order.  Most rows share their values with many others, so the second
holds each row's place in a list of distinct rows, and each further file a column of that list.
Tables over the same keys can share the files that hold them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


@dataclass
class HashTable:
    """Where the parts of a table lie: for each part its number, file name and row count.

    ``kinds`` are the types of the columns beside the keys.
    """

    folder: str
    bits: int
    kinds: tuple[str, ...]
    parts: list[tuple[int, str, int]]
    _open: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each key's row in the whole table (-1 if it has none), then its columns' values (else 0)."""
        order = np.argsort(keys)
        wanted = keys[order]
        rows = np.full(len(keys), -1, np.int64)
        columns = [np.zeros(len(keys), kind) for kind in self.kinds]
        base = 0
        for number, name, count in self.parts:
            low, high = np.searchsorted(wanted, np.array([number << (64 - self.bits), ((number + 1) << (64 - self.bits)) - 1], np.uint64))
            high += int(high < len(wanted) and wanted[high] == ((number + 1) << (64 - self.bits)) - 1)
            if low < high:
                held, place, *values = self._mapped(name)
                at = np.minimum(np.searchsorted(held, wanted[low:high]), count - 1)
                hit = held[at] == wanted[low:high]
                where, at = order[low:high][hit], at[hit]
                rows[where] = base + at
                at = place[at]
                for column, value in zip(columns, values):
                    column[where] = value[at]
            base += count
        return rows, *columns

    def columns(self, name: str) -> list[np.ndarray]:
        """A part's keys and the values of all its rows."""
        keys, place, *values = self._mapped(name)
        return [keys, *(value[place] for value in values)]

    def _mapped(self, name: str) -> list[np.ndarray]:
        if name not in self._open:
            held, own = name.split()
            keys = _mapped(f"{self.folder}/{held}.keys", "<u8")
            place, *values = (_mapped(f"{self.folder}/{own}.{i}", kind) for i, kind in enumerate(["u1", *self.kinds]))
            self._open[name] = [keys, place.view(f"<u{len(place) // len(keys)}"), *values]
        return self._open[name]


def write_part(folder: str, keys: np.ndarray | str, *columns: np.ndarray) -> str:
    """Write one part under a name of its own, so that a repeated task never touches another's files.

    In place of the keys it takes the name of a part in the same folder that has them already.
    """
    own = uuid.uuid4().hex
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    held = keys.split()[0] if isinstance(keys, str) else own
    written = {} if isinstance(keys, str) else {"keys": keys}
    for ending, values in (written | dict(enumerate(_distinct(columns)))).items():
        with files.open_output_stream(f"{path}/{own}.{ending}") as out:
            out.write(np.ascontiguousarray(values).data)
    return f"{held} {own}"


def _distinct(columns: tuple[np.ndarray, ...]) -> list[np.ndarray]:
    """Each row's place in the list of distinct rows, in as few bytes as hold it, then that list's columns."""
    first, place = np.zeros(1, np.int64), np.zeros(len(columns[0]), np.int64)
    for values in columns:
        held, inverse = np.unique(values, return_inverse=True)
        _, first, place = np.unique(place * len(held) + inverse, return_index=True, return_inverse=True)
    return [place.astype(np.min_scalar_type(len(first) - 1)), *(values[first] for values in columns)]


def _mapped(uri: str, kind: str) -> np.ndarray:
    """The file's values, mapped from disk; from a remote store by way of a local file that vanishes with the mapping."""
    files, path = FileSystem.from_uri(uri)
    if isinstance(files, LocalFileSystem):
        return np.memmap(path, kind, "r")
    copy, name = tempfile.mkstemp()
    with files.open_input_stream(path) as source, os.fdopen(copy, "wb") as out:
        while block := source.read(1 << 24):
            out.write(block)
    mapped = np.memmap(name, kind, "r")
    os.unlink(name)
    return mapped


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """Unsigned integers as compressed bytes; of ascending ones only the steps are kept."""
    steps = np.diff(values, prepend=values.dtype.type(0)) if ascending else values
    planes = np.ascontiguousarray(steps).view(np.uint8).reshape(len(values), -1).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True) if len(values) else b""


def unpack(packed: bytes, kind: str, count: int, ascending: bool = False) -> np.ndarray:
    size = np.dtype(kind).itemsize
    if not count:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed, count * size, "zstd"), np.uint8).reshape(size, count)
    steps = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind) if ascending else steps
