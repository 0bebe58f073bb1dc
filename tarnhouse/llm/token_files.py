"""Read and write a tokenized corpus as a folder of directly addressable files.

``codes/*.dac`` files store the token IDs of consecutive documents, in sections of a few megabytes. A section
consists of little-endian 64-bit words: a magic number; the document count and the non-null document ID count;
those IDs; each document's first token offset, and the total token count; then the tokens, encoded with
:mod:`tarnhouse.llm.addressable_codes`.

``manifest/`` is a Parquet table listing each section and its ``start`` in the global token stream. It is written
last and references only files from successful tasks, so orphan files from a lost executor are never read.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    zeroifnull,
)

from tarnhouse.llm import addressable_codes
from tarnhouse.llm.addressable_codes import WORD_DTYPE, DirectlyAddressableCodes
from tarnhouse.llm.arrays import binary_array
from tarnhouse.llm.texts import CHUNK_BYTES, WorkerSingleton, chunk_ranges, text_bytes
from tarnhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, broadcast_encoder
from tarnhouse.runtime import filesystem
from tarnhouse.runtime.scratch import materialize, release
from tarnhouse.runtime.task_files import resolve_arrow_path

MAGIC = b"TOKDAC01"

# Bin size for the range join of token positions to sections; roughly the length of one section.
_STRETCH = 2**20

_SECTION_KEYS = ["file", "byte_offset", "n_bytes", "start"]
_MANIFEST_SCHEMA = """
    file STRING, byte_offset BIGINT, n_bytes BIGINT, start BIGINT, n_tokens BIGINT,
    first_doc_id BIGINT, last_doc_id BIGINT
"""


@dataclass(frozen=True)
class TokenFiles:
    """Token files in ``folder``, which executors access through PyArrow on a shared mount, HDFS or an object store."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_token_id: int = 0,
        text_per_section: int = CHUNK_BYTES,
    ) -> None:
        """Tokenize each ``text`` with the vocabulary at ``tokenizer_path`` and write the token IDs by ascending ``doc_id``.

        Each document ends with ``eos_token_id``; null or empty text produces only that token. Each task writes one
        file, and documents never span sections. Rows with the same ID are all written, ordered by text hash, and
        null IDs sort last. Other columns are ignored. Empty input produces an empty manifest. Raises
        ``FileExistsError`` if the folder already has a manifest.
        """
        if filesystem.has_data_files(self.spark, self._manifest_path):
            raise FileExistsError(self._manifest_path)
        texts = docs.select(
            col("doc_id").cast("long"),
            text_bytes().alias("text"),
            F.hash("text").alias("variant"),
        )
        sort_keys = [col("doc_id").asc_nulls_last(), "variant"]
        encoder = broadcast_encoder(self.spark, tokenizer_path, eos_token_id)
        write_partition = partial(
            _write_file,
            encoder=encoder,
            folder=self._codes_path,
            text_per_section=text_per_section,
        )
        entries = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, _MANIFEST_SCHEMA)
        )
        sections = materialize(
            entries.withColumn("part", spark_partition_id()), "sections"
        )

        # This unpartitioned window only processes one row per task.
        preceding_window = Window.orderBy("part").rowsBetween(
            Window.unboundedPreceding, -1
        )
        partitions = sections.groupBy("part").agg(F.sum("n_tokens").alias("size"))
        partitions = partitions.select(
            "part", zeroifnull(F.sum("size").over(preceding_window)).alias("before")
        )
        manifest = sections.join(partitions, "part").withColumn(
            "start", col("start") + col("before")
        )
        manifest.drop("part", "before").write.parquet(
            self._manifest_path, mode="append"
        )
        release(sections)

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path)

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids`` (32-bit, little-endian)."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sections = (
            self.manifest().select(*_SECTION_KEYS).repartition(n_partitions, "start")
        )
        read_partition = partial(_read_documents, folder=self._codes_path)
        return sections.mapInArrow(
            read_partition, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token`` at each in-range ``position`` without decoding any other tokens."""
        position = col("position")
        end = col("start") + col("n_tokens")
        bins = sequence(floor(col("start") / _STRETCH), floor((end - 1) / _STRETCH))
        sections = self.manifest().withColumn("stretch", explode(bins))
        binned_positions = positions.select(
            position.cast("long"), floor(position / _STRETCH).alias("stretch")
        )
        matched = binned_positions.join(sections, "stretch").filter(
            (position >= col("start")) & (position < end)
        )
        matched = matched.select(*_SECTION_KEYS, "position").sortWithinPartitions(
            "start"
        )
        return matched.mapInArrow(
            partial(_lookup_tokens, folder=self._codes_path),
            "position BIGINT, token BIGINT",
        )

    @property
    def _manifest_path(self) -> str:
        return posixpath.join(self.folder, "manifest")

    @property
    def _codes_path(self) -> str:
        return filesystem.qualify_path(self.spark, posixpath.join(self.folder, "codes"))


@dataclass(frozen=True)
class Section:
    """An open section, as used by a training data loader. Document i's tokens start at ``offsets[i]`` in ``codes``."""

    doc_ids: pa.Array
    offsets: np.ndarray
    codes: DirectlyAddressableCodes

    @classmethod
    def open(cls, folder: str, entry: dict) -> "Section":
        """Memory-map the section for a manifest ``entry``, or fetch only its byte range from a remote store."""
        fs, path = resolve_arrow_path(posixpath.join(folder, entry["file"]))
        with fs.open_input_file(path) as file:
            file.seek(entry["byte_offset"])
            words = np.frombuffer(file.read_buffer(entry["n_bytes"]), WORD_DTYPE)
        if words[:1].tobytes() != MAGIC:
            raise ValueError(
                f"{path} has no section of tokens at byte {entry['byte_offset']}."
            )
        n_documents, n_non_null = words[1:3].tolist()
        non_null_ids, offsets, codes = np.split(
            words[3:], [n_non_null, n_non_null + n_documents + 1]
        )
        doc_ids = pa.concat_arrays(
            [
                pa.array(non_null_ids.view("<i8")),
                pa.nulls(n_documents - n_non_null, pa.int64()),
            ]
        )
        return cls(doc_ids, offsets.view("<i8"), DirectlyAddressableCodes(codes))


def _write_file(
    batches: Iterable[pa.RecordBatch],
    encoder: WorkerSingleton[Encoder],
    folder: str,
    text_per_section: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's documents to a file unique to this task attempt, yielding a manifest entry per section."""
    fs, path = resolve_arrow_path(folder)
    filename = f"{uuid.uuid4().hex}.dac"
    file = None
    start = 0
    with ExitStack() as stack:
        for docs in (
            batch[rows]
            for batch in batches
            for rows in chunk_ranges(batch["text"], text_per_section)
        ):
            if file is None:
                fs.create_dir(path)
                file = stack.enter_context(
                    fs.open_output_stream(posixpath.join(path, filename))
                )
            tokens, offsets = encoder.get().encode(docs["text"])
            non_null_ids, byte_offset = docs["doc_id"].drop_null(), file.tell()
            file.write(MAGIC)
            file.write(
                np.concatenate(
                    [[len(docs), len(non_null_ids)], non_null_ids.to_numpy(), offsets]
                ).astype("<i8")
            )
            file.write(addressable_codes.encode(tokens))
            yield pa.record_batch(
                {
                    "file": [filename],
                    "byte_offset": [byte_offset],
                    "n_bytes": [file.tell() - byte_offset],
                    "start": [start],
                    "n_tokens": [len(tokens)],
                    "first_doc_id": pa.array([pc.min(non_null_ids)]),
                    "last_doc_id": pa.array([pc.max(non_null_ids)]),
                }
            )
            start += len(tokens)


def _read_documents(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            section = Section.open(folder, entry)
            token_ids = binary_array(
                section.codes.all(), section.offsets * TOKEN_DTYPE.itemsize
            ).cast(pa.binary())
            starts = entry["start"] + section.offsets[:-1]
            lengths = np.diff(section.offsets)
            yield pa.record_batch(
                {
                    "doc_id": section.doc_ids,
                    "start": starts,
                    "n_tokens": lengths,
                    "ids": token_ids,
                }
            )


def _lookup_tokens(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in (
            pa.table(batch)
            .group_by(_SECTION_KEYS)
            .aggregate([("position", "list")])
            .to_pylist()
        ):
            positions = np.array(entry["position_list"])
            tokens = Section.open(folder, entry).codes.at(positions - entry["start"])
            yield pa.record_batch(
                {"position": positions, "token": tokens.astype(np.int64)}
            )
