"""Language identification by compression: a text belongs to the language whose sample compresses it best.

Each language has a dictionary of raw text from its training documents. A text is compressed with every dictionary,
and the smallest result wins. Long texts are compressed in blocks, because far from its start a text would be
described by its own past and not by the dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmotifs.llm.columns import held_out

#: A dictionary is made of this many documents at most, and of as many characters from each.
SAMPLE_DOCUMENTS = 120
SAMPLE_CHARACTERS = 1_000
BLOCK = 4096
#: A fast coder reads every text. One that also sees matches of three bytes rereads those with a narrow margin.
FAST, FINE = 3, 19
NARROW = 0.08
#: Below this relative distance between the two best languages, an answer is marked as rejected.
MIN_MARGIN = 0.02
UNDETERMINED = "und"
OTHER_THAN_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """A text's words in small letters, without the digits and marks that say nothing about its language."""
    return OTHER_THAN_LETTERS.sub(" ", text.lower()).strip()


def learn_dictionaries(documents: DataFrame) -> dict[str, bytes]:
    """Raw text for each language, from a bounded sample of its documents that are not held out.

    Each document gives a part from a place that its id decides, because many may open with the same header. Languages
    with more documents come first.
    """
    usable = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    places = F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), places).cast("int") + 1
    chosen = (
        usable.select("lang", "doc_id", F.substring(F.col("text"), start, F.lit(SAMPLE_CHARACTERS)).alias("part"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= SAMPLE_DOCUMENTS)
    )
    common = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    samples: dict[str, list[str]] = {row["lang"]: [] for row in common}
    for row in sorted(chosen.collect(), key=lambda row: (row["lang"], row["rank"])):
        samples[row["lang"]].append(row["part"])
    return {lang: _letters("\n".join(parts)).encode() for lang, parts in samples.items()}


def _identify(batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], min_margin: float) -> Iterator[pa.RecordBatch]:
    def coders(level: int, **more: int) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for lang, raw in dictionaries.items():
            known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            params = zstandard.ZstdCompressionParameters.from_level(
                level, source_size=BLOCK, dict_size=len(raw), write_content_size=False, write_dict_id=False, **more
            )
            known.precompute_compress(compression_params=params)
            made[lang] = zstandard.ZstdCompressor(dict_data=known, compression_params=params)
        return made

    fast, fine = coders(FAST), coders(FINE, min_match=3)

    def ranked(blocks: list[bytes], known: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float]:
        sizes = sorted((sum(len(coder.compress(block)) for block in blocks), k) for k, coder in enumerate(known.values()))
        return list(known)[sizes[0][1]], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

    def answer(text: str | None) -> tuple[str, float, bool]:
        raw = _letters(text or "").encode()
        if not dictionaries or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, True
        blocks = [raw[at : at + BLOCK] for at in range(0, len(raw), BLOCK)]
        lang, margin = ranked(blocks, fast)
        if margin < NARROW:
            lang, margin = ranked(blocks, fine)
        return lang, margin, margin < min_margin

    for batch in batches:
        answers = [answer(text.as_py()) for text in batch.column("text")]
        langs, scores, rejected = zip(*answers, strict=True) if answers else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["doc_id", "lang_pred", "score", "rejected"],
        )


def identify(documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """One row per document: doc_id, lang_pred, score and rejected.

    score is how much smaller the best result is than the second, from 0 to 1; rejected marks scores below
    `min_margin`, whose lang_pred is a guess. A text that is null or has no letter is `und` with score 0. Of equal
    results the language that comes first in `dictionaries` wins.
    """
    run = partial(_identify, dictionaries=dictionaries, min_margin=min_margin)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")
