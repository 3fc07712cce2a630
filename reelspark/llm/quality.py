"""Line-first quality rules for documents.

Every line of a text is judged on its own: a line that is mostly punctuation,
a navigation bar or boilerplate fails and is taken out. A document is then
rejected if it has too few words, repeats itself too much, or lost too much of
its text with the failed lines. All of it is Spark SQL expressions over the row,
so nothing is shuffled and a text of any length stays in its own row.

Null and blank texts have no words: all counts are 0 and the document is
rejected. Repeated rows each get their own result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from reelspark.llm.common import GAP_CHARS, read_table, with_row, word_array

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Share of a text's characters that failed lines may hold.
MAX_LOST_SHARE = 0.5
# Share of marks that prose hardly uses among the characters of a line.
MAX_MARK_SHARE = 0.15
# Separators of menus and link bars, per word of a line.
SEPARATORS = "|»•"
MAX_SEPARATORS_PER_WORD = 0.2
SYMBOLS = "#*$%&|<>"
MARKS = SYMBOLS + "!»•"
# Short lines with one of these phrases are page furniture, not text.
BOILERPLATE = (r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)"
               r"|accept (all )?cookies|enable javascript|lorem ipsum|skip to content|sign (in|up)"
               r"|log ?in|subscribe (now|to)|share (this|on)|read more|click here|back to top)\b")
MAX_BOILERPLATE_CHARS = 200


def _without(text: Column, characters: str) -> Column:
    """A text without some characters; plain replacement is far cheaper than a pattern here."""
    for character in characters:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(_without(text, characters))


def _repeated_words(starts: Column) -> Column:
    """Words covered by three-word windows starting at these sorted positions."""
    covered = F.transform(starts, lambda x, j: F.least(
        F.lit(3), F.coalesce(F.get(starts, j + 1) - x, F.lit(3))))
    return F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n)


def _is_boilerplate(line: Column) -> Column:
    return (F.length(line) <= MAX_BOILERPLATE_CHARS) & line.rlike(BOILERPLATE)


def _is_marks_or_menu(line: Column) -> Column:
    solid = F.length(_without(line, " "))
    words = F.length(line) - solid + 1
    return ((_count_of(line, MARKS) > MAX_MARK_SHARE * solid)
            | (_count_of(line, SEPARATORS) > MAX_SEPARATORS_PER_WORD * words))


def _lines_that(fail: bool, lines: Column, n_marks: Column) -> Column:
    """The lines that fail a rule, or the others; the mark rules need a text that has such marks at all."""
    def chosen(rule: Callable[[Column], Column]) -> Column:
        return F.filter(lines, rule if fail else lambda x: ~rule(x))
    return F.when(n_marks > 0, chosen(lambda x: _is_marks_or_menu(x) | _is_boilerplate(x))
                  ).otherwise(chosen(_is_boilerplate))


def _clean_text() -> Column:
    """The text of a measured row without its failed lines; the other lines, blank ones too, stay as they are."""
    text = F.col("row.text")
    return F.when(F.col("lost_chars") > 0, F.array_join(
        _lines_that(False, F.split(text, "\n"), F.col("n_marks")), "\n")).otherwise(text)


def _window_hashes(words: Column) -> Column:
    """A hash for each three-word window, by position."""
    hashes = F.transform(words, lambda x, i: F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _measured(docs: DataFrame) -> DataFrame:
    """Rows with their counts and verdict, in columns beside ``row``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    frame = with_row(docs, text=text, words=word_array(F.col("text")),
                     lines=F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(GAP_CHARS)) != ""))
    frame = frame.select(
        "row", "lines", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        _count_of(F.col("text"), MARKS).alias("n_marks"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("words")).alias("hashes"))
    lost = F.aggregate(_lines_that(True, F.col("lines"), F.col("n_marks")), F.lit(0).cast("long"),
                       lambda total, x: total + F.length(_without(x, " ")))
    # Only a text with a repeated window needs the positions of equal ones,
    # which stand next to each other once sorted.
    windows = F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    frame = frame.withColumns({"lost_chars": lost, "windows": windows}).drop("hashes", "lines")
    repeated = F.filter("windows", lambda x, j: (
        F.coalesce(x["h"] == F.get("windows", j - 1)["h"], F.lit(False))
        | F.coalesce(x["h"] == F.get("windows", j + 1)["h"], F.lit(False))))
    frame = frame.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("windows")
    frame = frame.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("starts")), F.lit(0).cast("long")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (frame.drop("starts").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("lost_chars") <= MAX_LOST_SHARE * F.col("word_chars"))))


def quality_report(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and whether it is kept.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more in the text; ``lost_chars`` the characters of failed lines.
    ``clean_text`` is the text without them.
    """
    return _measured(docs.select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "lost_chars", "base_failed", "kept", _clean_text().alias("clean_text"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of documents that pass the rules, without the failed lines of their texts."""
    # The one-row generator keeps the filter from being pushed down, which would
    # compute the counts again inside its condition.
    judged = _measured(docs).select("row", "n_marks", "lost_chars", F.explode(F.array("kept")).alias("good"))
    return judged.filter("good").select(F.col("row").withField("text", _clean_text()).alias("row")).select("row.*")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality counts, verdict and cleaned text for every document of the folder."""
    return quality_report(read_table(spark, table_dir, "documents"))
