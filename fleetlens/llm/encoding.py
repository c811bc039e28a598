"""Encode texts to token ids and decode them again.

The corpus's most frequent words are encoded once and compiled into a lexicon
file that every executor maps into memory; only words outside it are merged
pair by pair. Both ways give the same ids.

Token ids travel as one binary value per text: little-endian unsigned 32-bit
integers.
"""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.bpe import CHUNKS, Remembered, Vocabulary, pieces
from fleetlens.llm.lexicon import Lexicon, compile_lexicon
from fleetlens.session import checkpoint_root, scratch_path
from fleetlens.sources.readings import read_table

#: Words in the lexicon, at most; it bounds the file (a few MB) and what the driver compiles.
LEXICON_WORDS = 50_000

#: Chunks of text, and words in them, remembered per Python worker; about 250 MB.
REMEMBERED = 900_000

#: Documents whose results a worker returns at once.
PART_ROWS = 500


class _Pieces(Remembered):
    """Packed token ids of pieces: from the lexicon, or merged if it lacks them."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None, remembered: int):
        super().__init__(remembered)
        self._merge, self._lexicon = vocabulary.merge, lexicon

    def find(self, piece: str) -> bytes:
        word = piece.encode()
        known = self._lexicon.get(word) if self._lexicon else None
        return array("I", self._merge(word) if known is None else known).tobytes()


class Encoder(Remembered):
    """Maps chunks of text to packed token ids."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None, remembered: int = REMEMBERED):
        super().__init__(remembered)
        self._vocabulary, self._pieces = vocabulary, _Pieces(vocabulary, lexicon, remembered)

    def find(self, chunk: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, pieces(chunk)))

    def encode(self, text: str) -> bytes:
        parts = self._vocabulary.parts(text)
        special = self._vocabulary.specials
        return b"".join(
            special[part].to_bytes(4, "little") if i % 2 else b"".join(map(self.__getitem__, CHUNKS.findall(part)))
            for i, part in enumerate(parts)
        )


def frequent_words(documents: DataFrame, text: str = "text", limit: int = LEXICON_WORDS) -> DataFrame:
    """The words between blanks, with the blank before them, that occur most often in all texts, and their counts.

    At most ``limit`` words: all whose count is above the first that would exceed it.
    """
    checkpoint_root(documents.sparkSession)
    words = documents.select(F.explode(F.split(F.col(text).cast("string"), " ")).alias("word")).groupBy("word").count()
    words = words.filter((F.col("count") > 1) & F.col("word").rlike(r"^\p{L}+$")).checkpoint()
    # How many words have each count: a small table, as high counts are rare and low ones few.
    sizes = words.groupBy("count").agg(F.count("*").alias("words"))
    at_least = sizes.withColumn("total", F.sum("words").over(Window.orderBy(F.desc("count"))))
    least = at_least.filter(F.col("total") <= limit).agg(F.min("count")).first()[0]
    chosen = words.filter(F.col("count") >= least) if least else words.limit(0)
    return chosen.select(F.concat(F.lit(" "), "word").alias("word"), "count")


def share_lexicon(spark: SparkSession, words: list[str], vocabulary: Vocabulary) -> str:
    """Compile the words into a lexicon file, give it to all executors, and return its name there.

    The file is written to the shared folder of ``spark.checkpoint.dir``;
    executors that join later fetch it too.
    """
    content = compile_lexicon((word.encode(), vocabulary.merge(word.encode())) for word in words)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_path(spark, "lexicon"), name)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(content))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


class _Workshop:
    """What one Python worker keeps between tasks: the vocabulary and, once used, its encoder."""

    def __init__(self, vocabulary: Vocabulary, lexicon_name: str | None, remembered: int):
        self.vocabulary, self._lexicon_name, self._remembered, self._encoder = vocabulary, lexicon_name, remembered, None

    @property
    def encoder(self) -> Encoder:
        if self._encoder is None:
            lexicon = Lexicon(SparkFiles.get(self._lexicon_name)) if self._lexicon_name else None
            self._encoder = Encoder(self.vocabulary, lexicon, self._remembered)
        return self._encoder


class Tokenizer:
    """Encodes and decodes with one vocabulary.

    ``words`` go to the lexicon; without them every word is merged anew.
    """

    def __init__(self, spark: SparkSession, words: list[str] = (), vocabulary_path: str | None = None, remembered: int = REMEMBERED):
        vocabulary = Vocabulary.load(vocabulary_path)
        name = share_lexicon(spark, list(words), vocabulary) if words else None
        self._shared = spark.sparkContext.broadcast(_Workshop(vocabulary, name, remembered))

    def encode(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """``doc_id``, packed ``token_ids`` and the text ``decoded`` from them, one row per document.

        Null and empty texts have no ids. Results leave in small parts, so a
        worker never holds those of a whole batch.
        """
        shared = self._shared

        def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), PART_ROWS):
                    part = batch.iloc[at : at + PART_ROWS]
                    ids = part["text"].map(shared.value.encoder.encode)
                    yield pd.DataFrame({"doc_id": part["doc_id"], "token_ids": ids, "decoded": ids.map(shared.value.vocabulary.decode)})

        rows = documents.select("doc_id", F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
        return rows.mapInPandas(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids binary, decoded string")

    def decode(self, token_ids: Column) -> Column:
        """The text of packed token ids; empty for null."""
        shared = self._shared

        @F.pandas_udf("string")
        def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for packed in batches:
                yield packed.map(shared.value.vocabulary.decode)

        return decoded(F.coalesce(token_ids, F.lit(b"")))


def encode_documents(
    documents: DataFrame, vocabulary_path: str | None = None, lexicon_words: int = LEXICON_WORDS, remembered: int = REMEMBERED
) -> DataFrame:
    """``doc_id``, the packed ``token_ids`` of the whole text and the text ``decoded`` from them, one row per document.

    ``remembered`` trades a worker's memory for time; it doesn't change the result.
    """
    words = [row.word for row in frequent_words(documents, limit=lexicon_words).collect()]
    return Tokenizer(documents.sparkSession, words, vocabulary_path, remembered).encode(documents)


def encoded_digests(encoded: DataFrame) -> DataFrame:
    """Token counts and SHA-256 digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded, as counts and digests for comparison between tokenizers."""
    return encoded_digests(encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text")))
