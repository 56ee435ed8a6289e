"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Equal lines are grouped first, so that each distinct line is described once: by the hashes of its character
shingles, the WIDTH characters from every character on. Its signature is the smallest few of them, in order. Lines
that have the same two hashes next to each other in their signatures fall into one band. Every pair of a small band is
compared exactly, by the Jaccard similarity of their shingles. In a larger band near neighbours are compared first; of
the lines that this leaves in different components, all pairs are compared that their whole sets of shingles don't rule
out. Of each connected component of equal and similar lines, only the first in order of document id stays.

Similar lines of up to 2 * SIGNATURE shingles always have a band in common. Of longer ones, a pair with a similarity of
exactly 0.8 has none, and is missed, less than 3 times in a million; more similar ones still more rarely.

Ids and hashes travel through the shuffles; texts only join the pairs to compare, and shingles those of split bands.
Everything is built-in DataFrame functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.joins import packed, sized, text_key
from tickwise.session import new_job_dir

WIDTH = 12
SIGNATURE = 20
REACH = 15
CHUNK = 512


def shingles(line: Column) -> Column:
    """Hashes of the WIDTH characters from every character of a line on; of the whole line if it is shorter.

    Characters of UTF-16 have a fixed width, so each shingle is cut out without a walk from the line's start. The outer
    transform hands the encoded line to the inner one as it is, where a column would be copied for every shingle.
    """

    def hashes(encoded: Column) -> Column:
        last = F.greatest(F.length(encoded) - 2 * WIDTH + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last, F.lit(2)), lambda i: F.xxhash64(F.substring(encoded, i, F.lit(2 * WIDTH))))

    return F.transform(F.array(F.encode(line, "UTF-16BE")), hashes)[0]


def _bands(signature: Column) -> Column:
    """Keys of every two neighbours in a signature; a line with one shingle has that as its key."""
    pairs = F.transform(F.slice(signature, 2, SIGNATURE), lambda y, i: F.xxhash64(F.get(signature, i), y))
    return F.when(F.size(signature) == 1, signature).otherwise(pairs)


def _stored(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared job folder. They take less space than a checkpoint, and are computed once for it."""
    folder = new_job_dir(rows.sparkSession, "line_dedup")
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _lines(docs: DataFrame) -> DataFrame:
    """A row for each line that isn't blank: document, position and text.

    The outer form of posexplode spares a filter on empty arrays, for which Spark would split all texts twice.
    """
    lines = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode_outer(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.trim("line") != "")


def _hashed(lines: DataFrame) -> DataFrame:
    """The lines with two hashes, which together stand for the text."""
    return lines.withColumns({"hash": F.xxhash64("line"), "check": F.hash("line")})


def distinct_lines(docs: DataFrame) -> DataFrame:
    """A row for each distinct line of docs, stored in the shared job folder: line_id, line, hash, check and repeated
    (whether it occurs more than once).

    Only lines that occur more than once are shuffled as texts.
    """
    every = _hashed(_lines(docs)).select("line", "hash", "check")
    repeated = sized(_stored(every.groupBy("hash", "check").agg(F.count("*").alias("n")).where("n > 1").drop("n")))
    once = every.join(repeated, ["hash", "check"], "left_anti").select("line", F.lit(False).alias("repeated"))
    more = every.join(repeated, ["hash", "check"], "left_semi").select("line").distinct().withColumn("repeated", F.lit(True))
    return _stored(_hashed(once.union(more)).withColumn("line_id", F.monotonically_increasing_id()))


def _members(lines: DataFrame) -> DataFrame:
    """A row for each line in each band of at least two lines: band, line_id, shingle_count, first, first_count and n.

    shingle_count is the number of distinct shingles. first is the band's smallest line_id, n its number of lines.
    """
    described = lines.select("line_id", F.array_distinct(F.sort_array(shingles(F.col("line")))).alias("shingles"))
    described = described.select("line_id", F.size("shingles").alias("shingle_count"), F.slice("shingles", 1, SIGNATURE).alias("signature"))
    bands = described.select("line_id", "shingle_count", F.explode(_bands(F.col("signature"))).alias("band"))
    band = W.partitionBy("band")
    sizes = {"n": F.count("*").over(band), "first": F.min("line_id").over(band), "first_count": F.min_by("shingle_count", "line_id").over(band)}
    return _stored(bands.withColumns(sizes).where("n > 1"))


def _pairs(one: Column, other: Column) -> list[Column]:
    """Two lines, each a struct of line_id and shingle_count, as the columns a and b in order of line_id."""
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _near(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of lines of a band: each with the REACH lines before it in order of length, and with a large band's first.

    That is every pair of a small band. Larger bands are dealt into chunks, so that no task gets a whole one; _apart has
    the rest of their pairs.
    """
    line = F.struct("line_id", "shingle_count")
    chunked = members.withColumn("chunk", F.pmod(F.xxhash64("line_id"), F.ceil(F.col("n") / CHUNK)))
    before = F.collect_list(line).over(W.partitionBy("band", "chunk").orderBy("shingle_count", "line_id").rowsBetween(-REACH, -1))
    first = F.struct(F.col("first").alias("line_id"), F.col("first_count").alias("shingle_count"))
    near = F.when(F.col("n") > REACH + 1, F.array_append("before", first)).otherwise(F.col("before"))
    pairs = chunked.withColumn("before", before).select(line.alias("line"), F.explode(near).alias("other"))
    return pairs.where("line.line_id != other.line_id").select(*_pairs(F.col("line"), F.col("other")))


def _apart(members: DataFrame, lines: DataFrame, roots: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of larger bands that may be similar and aren't connected yet, however many lines a band has.

    Shingles found in one component only come first in a line's order, then the others, rare ones first. Similar lines
    of two components share a shingle early in both orders, with enough shingles left behind it.
    """
    large = members.where(F.col("n") > REACH + 1).select("band", "line_id", "shingle_count")
    placed = _stored(large.join(roots.withColumnRenamed("node", "line_id"), "line_id", "left").withColumn("root", F.coalesce("root", "line_id")))
    split = _stored(placed.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("band"))
    wanted = _stored(placed.join(sized(split), "band", "left_semi").select("line_id", "root", "shingle_count").distinct())
    texts = lines.select("line_id", "line").join(sized(wanted), "line_id")
    single = texts.select("line_id", "root", "shingle_count", F.explode(F.array_distinct(shingles(F.col("line")))).alias("hash"))
    common = single.groupBy("hash").agg(F.count("*").alias("n"), F.min("root").alias("x"), F.max("root").alias("y")).where("x < y")
    order = F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("order")
    ordered = single.join(sized(_stored(common.select("hash", "n"))), "hash").groupBy("line_id", "root", "shingle_count").agg(order)
    own = F.col("shingle_count") - F.size("order")
    early = F.floor((1 - similarity) * F.col("shingle_count") + 1e-9) + 1 - own
    ordered = ordered.withColumn("own", own).withColumn("early", F.slice("order", 1, F.greatest(early, F.lit(0)).cast("int")))
    keys = ordered.select("line_id", "root", "shingle_count", "own", F.posexplode("early").alias("at", "key"))
    left = F.col("shingle_count") - F.col("own") - F.col("at")
    keys = _stored(keys.select(F.col("key.hash").alias("hash"), "root", "line_id", F.col("shingle_count").alias("size"), left.alias("left")))
    groups = _stored(keys.select("hash", "root").distinct())
    met = groups.toDF("hash", "x").join(groups.toDF("hash", "y"), "hash").where("x < y")
    pairs = met.join(keys.toDF("hash", "x", "a", "a_size", "a_left"), ["hash", "x"]).join(keys.toDF("hash", "y", "b", "b_size", "b_left"), ["hash", "y"])
    enough = F.least("a_left", "b_left") * (1 + similarity) + 1e-9 >= similarity * (F.col("a_size") + F.col("b_size"))
    one, other = (F.struct(F.col(x).alias("line_id"), F.col(f"{x}_size").alias("shingle_count")) for x in "ab")
    return pairs.where(enough).select(*_pairs(one, other))


def _compared(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingles have at least this Jaccard similarity, as edges (a, b) between line ids."""
    counts = [F.col("a.shingle_count"), F.col("b.shingle_count")]
    pairs = _stored(pairs.where(F.least(*counts) + 1e-9 >= similarity * F.greatest(*counts)).distinct())
    wanted = _stored(pairs.select(F.explode(F.array("a", "b")).alias("line")).select("line.*").distinct())
    texts = _stored(lines.select("line_id", "line").join(sized(wanted), "line_id"))
    both = pairs.select(F.col("a.line_id").alias("a"), F.col("b.line_id").alias("b"))
    both = both.join(texts.toDF("a", "x", "x_count"), "a").join(texts.toDF("b", "y", "y_count"), "b")
    union = F.size(F.array_union(shingles(F.col("x")), shingles(F.col("y"))))
    return _stored(both.where(F.col("x_count") + F.col("y_count") + 1e-9 >= (1 + similarity) * union).select("a", "b"))


def similar_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Edges (a, b) between lines whose shingles have at least this Jaccard similarity.

    Pairs that other edges connect already may be missing; the connected components are those of all similar pairs.
    """
    members = _members(lines)
    edges = _compared(_near(members), lines, similarity)
    return edges.union(_compared(_apart(members, lines, connected_components(edges), similarity), lines, similarity))


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents, each without the lines that equal or resemble a line kept elsewhere.

    docs has doc_id and text; the result has its columns and all its rows. The line that stays is the first by
    (doc_id, text key, position). Blank lines always stay, null texts stay null, and a text that loses all its
    lines becomes empty. Rows that repeat id and text count as one document and keep the same lines.
    """
    lines = distinct_lines(docs)
    roots = connected_components(similar_lines(lines, similarity)).withColumnRenamed("node", "line_id")
    groups = lines.select("line_id", "hash", "check", "repeated").join(roots, "line_id", "left").where("repeated or root is not null")
    groups = _stored(groups.select("hash", "check", F.coalesce("root", "line_id").alias("root")))
    place = F.struct("doc_id", "text_key", "at")
    found = _stored(_hashed(_lines(docs)).join(sized(groups), ["hash", "check"]).select("root", place.alias("place")))
    kept = found.groupBy("root").agg(F.min("place").alias("kept"))
    gone = found.join(kept, "root").where("place != kept").groupBy("place.doc_id", "place.text_key").agg(F.collect_set("place.at").alias("gone"))
    gone = _stored(gone)
    marked = packed(docs).withColumn("key", text_key(F.col("row.text"))).join(
        sized(gone, F.size("gone")), F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key")), "left"
    )
    marked = marked.withColumn("lines", F.when(F.col("gone").isNotNull(), F.split("row.text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(text)
    return marked.select(F.col("row").withField("text", text).alias("row")).select("row.*")
