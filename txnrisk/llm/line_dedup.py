"""Line dedup: passages that were seen before are cut from later documents.

Lines end at line breaks and sentence ends. Long ones are wrapped behind a word that its own
characters single out, so the wraps of a passage fall in step wherever it stands in a sentence or
paragraph. Every three consecutive lines form a window. Windows that occur
twice or more in the corpus are removed wherever they occur after the first time;
overlapping windows are merged, so whole passages go at once. The first place is the one in
the smallest document id. Where a text repeats itself, the lines of the first place stay, also
those that a later place in the same text overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.llm.shingles import as_struct, from_struct
from txnrisk.session import cut_lineage

# A line of five to twelve words is wrapped behind a word that ends in d, n, t, y, 0, 3 or 7. Words that
# end in no ASCII letter or digit wrap it if their length is a multiple of three, in any script.
_GOES_ON = r"(?:\S++(?<=[a-ce-mo-su-xzA-CE-MO-SU-XZ1245689])|(?!(?:\S{3})++[ \t])\S++(?<![0-9A-Za-z.!?]))"
# Words that end no line, with another word behind them on the same line, then the last word
# with the space behind it. The lines of a text join to the text.
LINE_PATTERN = (r"(?:\S++(?<![.!?])[ \t]++(?=\S)){0,4}+"
                rf"(?:{_GOES_ON}[ \t]++(?=\S)){{0,7}}+\S++\s*+|\s++")
WINDOW = 3
# What a run of lines is: seen in an earlier text, seen before in the same text, or that first place in it.
KINDS = ELSEWHERE, AGAIN, FIRST = "elsewhere", "again", "first_place"


def _lines(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE_PATTERN), F.lit(0))


def _windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``pos`` and ``window`` of every three consecutive lines."""
    hashed = docs.select("doc_id", F.transform(_lines(F.col("text")), lambda line: F.xxhash64(F.rtrim(line, F.lit(" \n\r\t")))).alias("h"))
    following = [F.slice("h", k + 1, F.greatest(F.size("h") - k, F.lit(0))).alias(f"h{k}") for k in range(WINDOW)]
    shifted = hashed.where(F.size("h") >= WINDOW).select("doc_id", *following)
    names = [f"h{k}" for k in range(WINDOW)]
    return (shifted.select("doc_id", F.posexplode(F.arrays_zip(*names)).alias("pos", "w"))
            .where(F.col("w")[names[-1]].isNotNull())
            .select("doc_id", "pos", F.xxhash64(*[F.col("w")[n] for n in names]).alias("window")))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, for each kind, the merged first and last lines, counted from 0."""
    windows = cut_lineage(_windows(docs))
    place = F.struct("doc_id", "pos")
    # Most windows occur once. They are counted out first, so only the others carry their places along. What is known of each
    # window is written before it is joined to its places: only then can the places of a very frequent one go to several tasks.
    often = cut_lineage(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window"))
    repeated = cut_lineage(windows.join(often, "window").select("doc_id", "pos", "window"))
    first = cut_lineage(repeated.groupBy("window").agg(F.min(place).alias("first")))
    again, once = (F.struct(F.lit(KINDS.index(kind)).alias("kind"), at.alias("pos")) for kind, at in (
        (AGAIN, F.col("pos")), (FIRST, F.col("first.pos"))))
    elsewhere = F.struct(F.lit(KINDS.index(ELSEWHERE)).alias("kind"), F.col("pos").alias("pos"))
    later = repeated.join(first, "window").where(place > F.col("first")).select("doc_id", F.explode(
        F.when(F.col("first.doc_id") == F.col("doc_id"), F.array(again, once)).otherwise(F.array(elsewhere))).alias("at")).select(
        "doc_id", "at.kind", "at.pos")
    in_text = Window.partitionBy("doc_id", "kind").orderBy("pos")
    gap = F.coalesce(F.col("pos") - F.lag("pos").over(in_text) > WINDOW, F.lit(True))
    runs = (later.withColumn("run", F.sum(gap.cast("int")).over(in_text))
            .groupBy("doc_id", "kind", "run").agg(F.min("pos").alias("first"), (F.max("pos") + WINDOW - 1).alias("last")))
    return runs.groupBy("doc_id").agg(*[
        F.collect_list(F.when(F.col("kind") == i, F.struct("first", "last"))).alias(kind) for i, kind in enumerate(KINDS)])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``, and the number
    of lines cut in ``n_lines_removed``.

    Short passages such as headers and sign-offs go like long ones. A text that is one large
    repetition becomes empty. Null texts stay null, and texts of fewer than three lines and
    rows without an id are unchanged. An id stands for one text; repeated rows are treated
    alike. All other columns are kept.
    """
    found = repeated_runs(docs.where("doc_id is not null and text is not null")
                          .select("doc_id", F.col("text").cast("string")))
    joined = docs.select(as_struct(docs), "doc_id").join(found, "doc_id", "left")
    cut = joined.withColumn("text", F.col("row")["text"].cast("string"))
    cut = cut.withColumn("lines", F.when(F.col(ELSEWHERE).isNotNull(), _lines(F.col("text"))))

    def lies_in(i: Column, kind: str) -> Column:
        return F.exists(kind, lambda run: i.between(run["first"], run["last"]))

    cut = cut.withColumn("kept", F.filter("lines", lambda _, i: ~(
        lies_in(i, ELSEWHERE) | (lies_in(i, AGAIN) & ~lies_in(i, FIRST)))))
    return from_struct(cut, docs.columns, text=F.coalesce(F.array_join("kept", ""), F.col("text")),
                       n_lines_removed=F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).cast("long"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with later occurrences of repeated passages removed."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text"))
