"""Audit of sources: how far the words of each differ from those of others in the same language.

Texts are cut at white space into chunks, which repeat far more than texts do.
Each task counts the chunks of its documents; each distinct chunk is then cut
into terms once. Chunks whose terms are too rare to matter are left out before
the terms of the others are joined back to the counts.

All shares are whole numbers out of ``SHARES``, so that results are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cyclewise.session import new_run_dir

#: A term is a run of letters A-Z and of all characters outside ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MARKS = "".join(chr(c) for c in range(128) if not chr(c).isalpha())
LEAST_DOCUMENTS = 10
TOP_TERMS = 10
SHARES = 1_000_000_000
#: Bytes of texts whose chunks are counted together.
AT_ONCE = 1 << 24
#: Bytes of the longest chunk that may hold several terms.
LONGEST = 1000
#: Sources and terms that are compared at once.
TILE, STRIPE = 256, 4096
#: A chunk in some texts of a language: how often each source has it, and up to so many of the documents that have it.
COUNTED = "lang string, chunk string, uses array<struct<source:string,n:long>>, listed int, docs array<long>"


def runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def lists(starts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)).astype(np.int32), values)


def chunks_of(texts: pa.Table, number: int, least: int) -> pa.RecordBatch:
    """From lang, source and text to rows of ``COUNTED``; documents are numbered from ``number``.

    Chunks are in lower case and without digits and marks around them. Up to
    ``least`` documents are listed: whether more have the chunk doesn't matter.
    """
    texts = texts.sort_by([("lang", "ascending"), ("source", "ascending")])
    lang, source, text = (column.combine_chunks() for column in texts.columns)
    of_lang, of_source = (c.dictionary_encode().indices.to_numpy() for c in (lang, source))
    words = pc.ascii_split_whitespace(text)
    if (pc.max(pc.binary_length(words.flatten())).as_py() or 0) > LONGEST:
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(text, f"[{re.escape(MARKS)}]+", " "))
    doc = np.repeat(np.arange(len(texts)), pc.list_value_length(words))
    words = words.flatten().dictionary_encode()
    plain = pc.utf8_trim(pc.ascii_lower(words.dictionary), MARKS).dictionary_encode()
    chunk = plain.indices.to_numpy()[words.indices.to_numpy()]
    order = np.argsort(chunk, kind="stable")
    chunk, doc = chunk[order], doc[order]
    in_source = runs(chunk, of_lang[doc], of_source[doc])
    n = np.diff(in_source, append=len(doc))
    in_doc = runs(chunk, doc)
    row = runs(chunk[in_doc], of_lang[doc[in_doc]])
    listed = np.arange(len(in_doc)) - np.repeat(row, np.diff(row, append=len(in_doc))) < least
    listed_before = np.cumsum(listed) - listed
    uses = pa.StructArray.from_arrays([source.take(pa.array(doc[in_source])), pa.array(n)], ["source", "n"])
    docs = lists(listed_before[row], pa.array(number + doc[in_doc[listed]]))
    row = in_doc[row]
    return pa.RecordBatch.from_arrays([
        lang.take(pa.array(doc[row])), plain.dictionary.take(pa.array(chunk[row])),
        lists(np.searchsorted(in_source, row), uses), docs.value_lengths(), docs,
    ], ["lang", "chunk", "uses", "listed", "docs"])


def count_chunks(least: int):
    """Task body of ``chunks_of``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        waiting, size = [], 0
        for batch in batches:
            waiting.append(batch)
            size += batch.nbytes
            if size >= AT_ONCE:
                yield chunks_of(pa.Table.from_batches(waiting), number, least)
                number += sum(map(len, waiting))
                waiting, size = [], 0
        if waiting:
            yield chunks_of(pa.Table.from_batches(waiting), number, least)

    return count


def term_counts(texts: DataFrame, folder: str, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """How often each source uses the terms of at least ``least`` documents of its language.

    ``texts`` has lang, source and text without nulls. Intermediate tables and
    the result (lang, source, term, n) are written to ``folder``.
    """
    spark = texts.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    counted = texts.select("lang", "source", "text").mapInArrow(count_chunks(least), COUNTED)
    counted = stored(counted.where("chunk <> ''"), "chunks")
    # documents are listed up to ``least``, so these sums reach it exactly if the true numbers do
    chunks = counted.select("lang", "chunk", "listed").repartition("chunk").groupBy("chunk", "lang").agg(F.sum("listed").alias("docs"))
    chunks = chunks.groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs"))
    chunks = chunks.withColumn("terms", F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0)))
    times = F.transform(F.array_distinct("terms"), lambda t: F.struct(t.alias("term"), F.size(F.filter("terms", lambda u: u == t)).alias("times")))
    terms = chunks.select("chunk", "langs", F.explode(times).alias("t")).select("chunk", F.inline("langs"), "t.*")
    of_term = Window.partitionBy("lang", "term")
    terms = terms.withColumn("most", F.sum("docs").over(of_term)).withColumn("sure", F.max("docs").over(of_term) >= least)
    terms = stored(terms.where(F.col("most") >= least).select("lang", "chunk", "term", "times", "sure"), "terms_of_chunks")
    found = counted.join(terms, ["lang", "chunk"])
    # a document may hold several chunks with one term
    unsure = found.where("not sure").select("lang", "term", F.explode("docs").alias("doc")).distinct()
    rare = unsure.groupBy("lang", "term").agg(F.count(F.lit(1)).alias("docs")).where(F.col("docs") < least)
    found = found.select("lang", "term", "times", F.inline("uses"))
    used = found.groupBy("lang", "source", "term").agg(F.sum(F.col("n") * F.col("times")).alias("n"))
    return stored(used.join(rare, ["lang", "term"], "left_anti"), "terms")


def share(n: Column | int, total: str, terms: str) -> Column:
    """The smoothed share of a term used ``n`` times, when all ``terms`` are used ``total`` times."""
    exact = lambda c: c.cast("decimal(19,0)")
    n = F.lit(n) if isinstance(n, int) else n
    return F.call_function("div", exact(F.lit(SHARES)) * exact(n + 2), exact(F.col(total) + 2 * F.col(terms))) + 1


def compare_sources(rows: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of each pair of sources over the terms of one stripe.

    Rows without a term give the share of a term that the source never uses,
    and how many terms it is counted for. Of two tiles, sources of the first
    are compared with those of the second.
    """
    bases = rows[rows.term.isna()].sort_values(["tile", "source"])
    rows = rows[rows.term.notna()]
    place = pd.Series(np.arange(len(bases)), index=bases.source)
    terms, _ = pd.factorize(rows.term)
    base = bases.share.to_numpy()
    shares = np.repeat(base[:, None], terms.max(initial=-1) + 1, axis=1)
    shares[place[rows.source].to_numpy(), terms] = rows.share
    first = int((bases.tile == bases.tile.iloc[0]).sum())  # sources of the first tile
    one_tile = first == len(bases)
    out = []
    for i in range(first):
        others = slice(i + 1 if one_tile else first, None)
        at_base = (base[others] - base[i]) ** 2 // (base[others] + base[i])
        apart = (shares[others] - shares[i]) ** 2 // (shares[others] + shares[i])
        values = apart.sum(axis=1) + at_base * (int(bases.terms.iloc[0]) - shares.shape[1])
        out.append(pd.DataFrame({"source": bases.source.iloc[i], "item": bases.source.iloc[others].to_numpy(), "value": values}))
    out = pd.concat(out)
    out.insert(0, "lang", bases.lang.iloc[0])
    return out


def divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language by their use of its terms.

    ``docs`` has text, lang and source; null is read as empty, and each row is
    one document. Only terms in at least ``least`` documents of a language
    count. Shares are smoothed by two uses of every term. Two shares p and q
    differ by (p - q)^2 / (p + q), floored. Returns lang, source, part, item,
    value and rank, where part is

    - ``pair``: item is another source of the language, value the sum of
      differences over all terms (0 if no term counts);
    - ``term``: item is one of the ``top`` terms that the source uses more than
      the language does, value its difference from the language.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    sources = texts.select("lang", "source").distinct()
    used = term_counts(texts, new_run_dir(docs.sparkSession, "divergence"), least)
    of_term = Window.partitionBy("lang", "term")
    by_lang = used.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = (
        sources.join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0)
        .withColumn("tile", F.floor(number / TILE).cast("int"))
        .withColumn("tiles", F.max("tile").over(Window.partitionBy("lang")) + 1)
        .withColumn("stripes", F.greatest(F.lit(1), F.ceil(F.col("terms") / STRIPE)).cast("int"))
        .withColumn("unused", F.when(F.col("terms") > 0, share(0, "total", "terms")).otherwise(1))
    )
    shares = used.withColumn("lang_n", F.sum("n").over(of_term)).join(sources, ["lang", "source"])
    shares = shares.withColumn("share", share(F.col("n"), "total", "terms"))

    p, q = F.col("share"), share(F.col("lang_n"), "lang_total", "terms")
    value = F.call_function("div", (p - q) * (p - q), p + q)
    terms = shares.where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), value.alias("value"))

    stripe = F.pmod(F.hash("term"), "stripes")
    columns = ["lang", "source", "tile", "tiles", "share", "terms", "term", "stripe"]
    # the terms of a stripe are not known to be complete before counting, so the first stripe stands for all unused ones
    bases = sources.withColumn("term", F.lit(None).cast("string")).withColumn("stripe", F.explode(F.sequence(F.lit(0), F.col("stripes") - 1)))
    bases = bases.withColumn("share", F.col("unused")).withColumn("terms", F.when(F.col("stripe") == 0, F.col("terms")).otherwise(0))
    tiled = shares.withColumn("stripe", stripe).select(columns).unionByName(bases.select(columns))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    key = ["lang", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "stripe"]
    sums = tiled.groupBy(*key).applyInPandas(compare_sources, "lang string, source string, item string, value long")
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", both.alias("pair"), "value").groupBy("lang", "pair.source", "pair.item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return terms.withColumn("rank", ranks).where(F.col("rank") <= top).unionByName(pairs.withColumn("rank", ranks))
