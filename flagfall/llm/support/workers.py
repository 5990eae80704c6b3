"""Run NumPy code over texts on the executors, in chunks of bounded byte size."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import flagfall
from flagfall.llm.support.arrays import changes, lengths_to_offsets
from flagfall.runtime.folders import Folder
from flagfall.runtime.scratch import new_scratch_path

CHUNK_BYTES = 2**20


def encode_utf8(text: Column | str) -> Column:
    """Encode the text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def iter_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks in order. Texts are not split, so a chunk's last may overrun ``chunk_bytes``."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    chunk_starts = np.flatnonzero(changes(byte_offsets // chunk_bytes)).tolist()
    for row_slice in map(slice, chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield row_slice, texts[row_slice].to_pylist()


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It must return one value of SQL type ``return_type`` per UTF-8 text.

    The UDF is marked non-deterministic only to stop Spark from evaluating it twice during filter pushdown.
    """
    ship_library(SparkSession.active())

    @arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(chunk) for _, chunk in iter_chunks(texts, chunk_bytes)]
        )

    return process_texts.asNondeterministic()(encode_utf8(text))


@functools.cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package so executors need not install it. If imported from an archive, it is already shipped."""
    package_dir = Path(flagfall.__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder, _, name = f"{new_scratch_path(spark, 'library')}.zip".rpartition("/")
    Folder(spark, folder).write_bytes(name, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{name}")
