"""Intermediate results kept as tables in the cluster's shared folder."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Iterable
from contextlib import contextmanager
from shutil import copyfileobj
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillage.session import run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a new shared folder and reads it back.

    Later steps read the written rows: a lost executor costs no recomputation
    of what came before, and row numbers drawn before the write stay fixed.
    """
    folder = run_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def no_cycle_search():
    """Pauses Python's search for reference cycles, which is slow beside large word tables and finds none there."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def give_back_memory() -> None:
    """Returns freed memory to the system: a Python worker lives on after its task, beside others that need it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def as_document(df: DataFrame, leave_out: tuple[str, ...] = ()):
    """The input row as one struct column named ``document``, without the named columns."""
    kept = [df[f"`{name}`"] for name in df.columns if name not in leave_out]
    return (F.struct(*kept) if kept else F.struct(F.lit(None).cast("string").alias("empty"))).alias("document")


def file_system(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a file or folder in the shared folder, for tasks that write their own formats."""
    return FileSystem.from_uri(uri if "://" in uri or ":" not in uri else uri.replace(":", "://", 1))


def write_file(uri: str, parts: Iterable[bytes | np.ndarray]) -> None:
    """Writes the parts one after another into a new file."""
    system, path = file_system(uri)
    system.create_dir(path.rsplit("/", 1)[0])
    with system.open_output_stream(path) as out:
        for part in parts:
            out.write(memoryview(part).cast("B") if len(part) else b"")


def mapped(uri: str, dtype: str) -> np.ndarray:
    """The file's values, mapped into memory; a file in a remote store is first copied to an unnamed local one."""
    system, path = file_system(uri)
    if system.get_file_info(path).size == 0:
        return np.zeros(0, dtype)
    if isinstance(system, LocalFileSystem):
        return np.memmap(path, dtype, "r")
    local = TemporaryFile()
    with system.open_input_stream(path) as source:
        copyfileobj(source, local)
    local.flush()
    return np.memmap(local, dtype, "r")
