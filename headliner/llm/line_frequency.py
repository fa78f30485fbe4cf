"""Quality rules: short and repetitive documents, and pages made of lines that a host repeats.

A line that many different documents of one host share (a menu, a notice, a
footer) says nothing about any of them.  Such lines are removed, and a
document of which little is left is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headliner.llm.tables import read_corpus, small_side, written
from headliner.session import checkpoint_dir

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50  # of a document's words in 3-word windows that recur
MAX_DOCUMENTS = 10  # different documents of a host that may share a line, whatever the host's size
MAX_SHARE = 0.05  # share of a host's different documents that may share a line
MISSED_COPIES = 0.01  # share of a host's texts that may be near copies not recognised as such
END_CHARS = 12  # an edited line still begins or ends with as many characters of the original
MIN_LEFT = 0.3  # share of a document's characters that must remain


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and the amount of white space."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"\d", "0"), r"\s+", " "))


def _end_hash(end: Column) -> Column:
    """Hash of a line's first or last characters without regard to case and digits."""
    return F.xxhash64(F.translate(F.lower(end), "123456789", "000000000"))


def _repeated_words() -> Column:
    """Words inside 3-word windows that occur twice or more, from the column ``windows`` of their hashes.

    Each hash gives up as many low bits as the window's position needs, so that
    one sort of plain integers brings equal windows together.
    """
    bits = F.ceil(F.log2(F.size("windows") + 1)).cast("int")
    packed = F.expr("array_sort(transform(windows, (h, i) -> shiftleft(shiftright(h, bits), bits) | i))")
    same = "shiftright(x, bits) = shiftright(element_at(packed, i + {0}), bits)"
    recurring = F.expr(
        "array_sort(transform(filter(packed, (x, i) -> "
        f"(i > 0 AND {same.format(0)}) OR (i < size(packed) - 1 AND {same.format(2)})), "
        "x -> x & (shiftleft(1L, bits) - 1)))")
    covered = F.expr("aggregate(recurring, struct(-3L AS last, 0L AS n), (a, p) -> "
                     "struct(p AS last, a.n + least(3L, p - a.last) AS n), a -> a.n)")
    return bits, packed, recurring, covered


def text_rules(docs: DataFrame) -> DataFrame:
    """Counts of each text: adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and windows."""
    split = docs.withColumn("_words", F.array_remove(F.split("text", SPACE + "+"), "")).withColumn(
        "_lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counted = split.select(
        *docs.columns, "_lines", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("CASE WHEN size(_words) < 3 THEN array() ELSE transform(slice(_words, 3, size(_words)), "
               "(w, i) -> xxhash64(_words[i], _words[i + 1], w)) END").alias("windows"))
    bits, packed, recurring, covered = _repeated_words()
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    none = F.array().cast("array<bigint>")
    return (counted.withColumn("bits", bits).withColumn("packed", F.when(some, packed).otherwise(none))
            .withColumn("recurring", F.when(F.size("packed") > 0, recurring).otherwise(none))
            .withColumn("n_repeat_words", covered).drop("bits", "packed", "recurring"))


def _shared_lines(each: DataFrame) -> DataFrame:
    """Lines in more than one different text of a host: (host, line, head, tail, n)."""
    return each.groupBy("host", "line").agg(F.count_distinct("content").alias("n"), F.min("head").alias("head"),
                                            F.min("tail").alias("tail")).where("n > 1")


def _near_copies(each: DataFrame, common: DataFrame) -> DataFrame:
    """Rows whose whole text is made of their host's common lines and of edited forms of these.

    A page made from a template has lines of its own beside the common ones.
    In a near copy, what is left beside them is mostly common lines with a few
    changed words, which still begin or end alike.
    """
    known = lambda c: small_side(common.select("host", c, F.lit(True).alias(f"known_{c}")).distinct().checkpoint())
    marked = each
    for c in ("line", "head", "tail"):
        marked = marked.join(known(c), ["host", c], "left")
    edited = F.col("known_head").isNotNull() | F.col("known_tail").isNotNull()
    chars = lambda which: F.sum(F.when(which, F.col("chars")).otherwise(0))
    common_line = F.col("known_line").isNotNull()
    return marked.groupBy("row").agg(
        chars(common_line).alias("common"), chars(~common_line & edited).alias("edited"),
        chars(~common_line & ~edited).alias("own")).where("common > 0 AND edited > 0 AND edited >= own").select("row")


def _frequent_lines(each: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """Lines that too many different documents of a host share, near copies not counted: (host, line)."""
    texts = lambda rows: rows.groupBy("host").agg(F.count_distinct("content").alias("texts"))
    hosts = texts(each).checkpoint()
    # near copies differ in which lines are edited, so lines at half the limit tell them apart too
    common = (_shared_lines(each).where(F.col("n") > max_documents / 2).join(small_side(hosts), "host")
              .where(F.col("n") > max_share / 2 * F.col("texts")).checkpoint())
    copies = _near_copies(each, common).checkpoint()
    different = each.join(small_side(copies), "row", "left_anti")
    limits = hosts.join(texts(different).withColumnRenamed("texts", "different"), "host").select("host", F.greatest(
        F.lit(max_documents), max_share * F.col("different"), MISSED_COPIES * F.col("texts")).alias("most"))
    return (_shared_lines(different).where(F.col("n") > max_documents).join(small_side(limits.checkpoint()), "host")
            .where("n > most").select("host", "line").checkpoint())


def line_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
               max_documents: int = MAX_DOCUMENTS, min_left: float = MIN_LEFT, max_share: float = MAX_SHARE) -> DataFrame:
    """Judge every whole text by itself and by the lines it shares with its host's other documents.

    A line is removed if more than ``max_documents`` different texts of its host
    hold it, and more than ``max_share`` of them.  Equal texts count once, and
    near copies are left out of the count, so copies are not taken for
    templates.  A null text has no words and fails; a null host is a host of
    its own; repeated rows are judged each; other columns are ignored.

    Returns doc_id, the counts, base_failed, kept, and frequent_lines, the
    hashes of the lines to remove (null if none).
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    judged = text_rules(rows)
    lines = F.transform("_lines", lambda x: F.struct(
        _line_hash(x).alias("line"), F.length(x).alias("chars"), _end_hash(F.substring(F.trim(x), 1, END_CHARS)).alias("head"),
        _end_hash(F.substring(F.trim(x), -END_CHARS, END_CHARS)).alias("tail")))
    judged = (judged.withColumn("lines", lines).withColumn("content", F.xxhash64("text"))
              .drop("text", "_lines", "windows").checkpoint().withColumn("row", F.monotonically_increasing_id()))
    each = judged.select("row", "host", "content", F.inline("lines"))
    frequent = _frequent_lines(each, max_documents, max_share)
    removed = each.join(small_side(frequent), ["host", "line"]).groupBy("row").agg(
        F.sum("chars").alias("removed"), F.collect_set("line").alias("frequent_lines"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    all_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    left = 1 - F.coalesce("removed", F.lit(0)) / all_chars
    return judged.join(removed, "row", "left").withColumn("base_failed", base_failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(left >= min_left, F.lit(False))).alias("kept"), "frequent_lines")


def remove_lines(text: Column, hashes: Column) -> Column:
    """The text without the lines whose hashes are given."""
    return F.when(hashes.isNull(), text).otherwise(F.array_join(F.filter(
        F.split(text, "\n"), lambda x: ~F.array_contains(hashes, _line_hash(x))), "\n"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    return line_rules(read_corpus(spark, data_dir, "documents")).drop("frequent_lines")


def keep_good_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        host_col: str = "source") -> DataFrame:
    """The documents that ``line_rules`` keeps, without the lines it removes; all columns stay.

    Rows that share an id stay or go together.
    """
    verdict = written(line_rules(docs, id_col, text_col, host_col).select(
        F.col("doc_id").alias("_id"), "kept", "frequent_lines"))
    rejected = verdict.where(~F.col("kept")).select("_id").distinct()
    removed = verdict.where(F.col("frequent_lines").isNotNull()).groupBy("_id").agg(
        F.flatten(F.collect_list("frequent_lines")).alias("_lines"))
    good = docs.join(small_side(rejected), docs[id_col] == F.col("_id"), "left_anti")
    return good.join(small_side(removed), good[id_col] == F.col("_id"), "left").withColumn(
        text_col, remove_lines(F.col(text_col), F.col("_lines"))).select(*docs.columns)
