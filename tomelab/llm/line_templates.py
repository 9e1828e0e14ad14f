"""Drop boilerplate lines by a log-template tree, in DataFrame operations alone.

Lines are parsed like log messages.  A fixed-depth tree sorts them by their number of
tokens and their leading tokens, with tokens that hold digits read as variable fields.
Within a leaf, lines that agree with the leaf's usual tokens in most positions form one
template, whose other positions are variable fields too.  A template that recurs across
documents is boilerplate: it stays in the first document only.  Short lines recur by chance,
however many documents hold them, so they go only within a longer passage that recurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tomelab.llm.tasks import read_table, write_stage

#: Leading tokens that lead to a leaf.
DEPTH = 4
#: Share of a line's tokens that must agree with the leaf's usual ones.
SIMILARITY = 0.7
#: So many tokens in a row don't recur by chance, in one line or in several.
PASSAGE = 6


def _document() -> Column:
    """What tells documents apart and orders them: the id, null ones last, and the text, as ids may repeat."""
    return F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("version"))


def _tokens(line: Column) -> Column:
    """The line's tokens, parted by blanks or tabs, with every token that holds a digit read as a variable field."""
    spaced = F.replace(line, F.lit("\t"), F.lit(" "))
    masked = F.when(spaced.rlike("[0-9]"), F.regexp_replace(spaced, "[^ 0-9]*+[0-9][^ ]*+", "<*>")).otherwise(spaced)
    return F.array_remove(F.split(masked, " "), "")


def _parsed_lines(documents: DataFrame) -> DataFrame:
    """``(doc, line, place, leaf, body, n_tokens)`` of every line that isn't blank; place leaves out blank lines, leaf and body are hashes."""
    numbered = F.transform(F.split("text", "\n"), lambda content, line: F.struct(line.alias("line"), content.alias("content")))
    full = F.filter(numbered, lambda one: F.trim(one["content"], F.lit(" \t")) != "")
    lines = documents.select(_document().alias("doc"), F.posexplode(full).alias("place", "one"))
    return lines.select("doc", "one.line", "place", _tokens(F.col("one.content")).alias("tokens")).select(
        "doc", "line", "place", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH)).alias("leaf"),
        F.xxhash64("tokens").alias("body"), F.size("tokens").alias("n_tokens"),
    )


def _varied_tokens(documents: DataFrame, bodies: DataFrame) -> DataFrame:
    """``(leaf, body, at, token)`` of one line per body, for leaves that hold more than one body."""
    varied = bodies.groupBy("leaf").agg(F.count("*").alias("bodies")).filter("bodies > 1").select("leaf")
    examples = bodies.join(varied, "leaf", "left_semi").groupBy(F.col("first.doc").alias("example_doc")).agg(
        F.collect_list(F.struct("first.line", "leaf", "body")).alias("examples")
    )
    found = documents.select(_document().alias("doc"), "text").join(examples, F.col("doc") == F.col("example_doc"))
    lines = found.select(F.split("text", "\n").alias("lines"), F.explode("examples").alias("example")).select(
        "example.leaf", "example.body", _tokens(F.get("lines", F.col("example.line"))).alias("tokens")
    )
    own = lines.select("leaf", "body", F.when(F.xxhash64("tokens") == F.col("body"), F.col("tokens")).alias("tokens"))
    return own.select("leaf", "body", F.posexplode("tokens").alias("at", "token"))


def _merged_bodies(tokens: DataFrame) -> DataFrame:
    """``(leaf, body, template)`` for bodies that share a template with another body of their leaf.

    Each round takes one template out of every part of a leaf: the lines close to the part's
    usual tokens.  The part's other lines are split by their token at one position.  Where
    templates mix, their fixed positions hold about as many different tokens as there are
    templates, while a variable field has a number of its own; so the first position with the
    commonest number is taken.  It ends when every line has a template or is alone.
    """
    merged, left = None, write_stage(
        tokens.select("leaf", F.col("leaf").alias("part"), "body", "at", F.xxhash64("token").alias("token")), "template-tokens"
    )
    while True:
        usual = left.groupBy("part", "at", "token").count().groupBy("part", "at").agg(
            F.max_by("token", F.struct("count", "token")).alias("usual"), F.count("*").alias("different")
        )
        usual = write_stage(usual, "usual-tokens")
        alike = usual.filter("different > 1").groupBy("part", "different").agg(F.count("*").alias("positions"), F.min("at").alias("at"))
        splits = alike.groupBy("part").agg(F.max_by("at", F.struct("positions", -F.col("different"))).alias("split_at"))
        close = left.join(usual.join(splits, "part"), ["part", "at"]).groupBy("leaf", "part", "body").agg(
            F.avg((F.col("token") == F.col("usual")).cast("int")).alias("share"),
            F.max(F.when(F.col("at") == F.col("split_at"), F.col("token"))).alias("split"),
        )
        close = write_stage(close.withColumn("close", F.col("share") >= SIMILARITY), "template-shares")
        groups = close.groupBy("part").agg(F.min(F.when(F.col("close"), F.col("body"))).alias("template"), F.count_if("close").alias("alike"))
        placed = close.join(groups.select("part", F.when(F.col("alike") > 1, F.col("template")).alias("template")), "part")
        found = write_stage(placed.filter("close and template is not null").select("leaf", "body", "template"), "templates")
        merged = found if merged is None else merged.union(found)
        rest = placed.filter("not close or template is null").select("leaf", "body", F.xxhash64("part", "split").alias("part"))
        several = rest.groupBy("part").count().filter("count > 1").select("part")
        rest = write_stage(rest.join(several, "part", "left_semi"), "template-parts")
        if rest.isEmpty():
            return merged
        left = write_stage(left.drop("part").join(rest, ["leaf", "body"]), "template-tokens")


def _shared_passages(lines: DataFrame) -> DataFrame:
    """``(doc, line)`` for the lines of passages that an earlier document holds too.

    ``lines`` has all lines that recur, with their ``template`` and whether they are ``short``
    of evidence.  From each line on, the runs of adjacent lines that just reach ``PASSAGE``
    tokens, counted from either end, are looked up; together they cover every longer passage.
    """
    own = lines.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("place", "line", "template", "n_tokens", "short"))).alias("own"))
    ahead = F.transform("own", lambda one, at: F.slice("own", at + 1, PASSAGE))
    rows = own.filter(F.exists("own", lambda one: one["short"])).select("doc", F.explode(ahead).alias("ahead"))
    first = F.get("ahead", F.lit(0))
    runs, later, short = [], F.lit(0), first["short"]
    for k in range(1, PASSAGE):
        one = F.get("ahead", F.lit(k))
        before, later, short = first["n_tokens"] + later, later + one["n_tokens"], short | one["short"]
        just = (first["n_tokens"] + later >= PASSAGE) & ((before < PASSAGE) | (later < PASSAGE))
        runs.append(F.when((one["place"] == first["place"] + k) & just & short, F.slice("ahead", 1, k + 1)))
    found = rows.select("doc", F.explode(F.array_compact(F.array(*runs))).alias("run")).select(
        "doc", F.xxhash64("run.template").alias("passage"), F.col("run.line").alias("lines")
    )
    found = write_stage(found, "passages")
    shared = found.groupBy("passage").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last")).filter("last > first_doc")
    return found.join(shared, "passage").filter("doc > first_doc").select("doc", F.explode("lines").alias("line"))


def recurring_lines(documents: DataFrame) -> DataFrame:
    """``(doc, lines)``: the numbers, from 0, of each document's lines that repeat an earlier document's template or passage.

    The earliest document is the one with the smallest doc_id.  Documents without such
    lines are left out; blank lines never count.
    """
    parsed = write_stage(_parsed_lines(documents), "lines")
    in_documents = parsed.groupBy("leaf", "body", "n_tokens", "doc").agg(F.min("line").alias("line"))
    bodies = write_stage(in_documents.groupBy("leaf", "body", "n_tokens").agg(
        F.count("*").alias("documents"), F.min(F.struct("doc", "line")).alias("first"), F.max("doc").alias("last_doc")
    ), "line-bodies")
    named = bodies.join(_merged_bodies(_varied_tokens(documents, bodies)), ["leaf", "body"], "left").withColumn(
        "template", F.coalesce("template", "body")
    )
    recurring = named.groupBy("leaf", "template").agg(
        F.min("first.doc").alias("first_doc"), F.max("last_doc").alias("last"),
        (F.first("n_tokens") < PASSAGE).alias("short"),
    ).filter("last > first_doc")
    repeated = named.select("leaf", "body", "template").join(recurring, ["leaf", "template"]).select(
        "leaf", "body", F.xxhash64("leaf", "template").alias("template"), "first_doc", "short"
    )
    lines = write_stage(parsed.join(repeated, ["leaf", "body"]).drop("leaf", "body"), "recurring-lines")
    alone = lines.filter("not short and doc > first_doc").select("doc", "line")
    return alone.union(_shared_passages(lines)).groupBy("doc").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(documents: DataFrame, count_as: str | None = None) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text``; all rows, other columns and other lines stay.

    A text whose lines all recur becomes empty, a null text stays null.  Rows that repeat a
    doc_id and its text count as one document.  ``count_as`` names a further column for the
    number of lines taken out.
    """
    found = recurring_lines(documents).select(F.col("doc").alias("recurring_doc"), F.col("lines").alias("recurring_lines"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("recurring_lines"))
    text = F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n")
    joined = documents.join(found, _document() == F.col("recurring_doc"), "left")
    cleaned = joined.withColumn("text", F.when(F.col("recurring_lines").isNull(), F.col("text")).otherwise(text))
    counted = [F.coalesce(F.size("recurring_lines"), F.lit(0)).cast("long").alias(count_as)] if count_as else []
    return cleaned.select(*documents.columns, *counted)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of ``documents`` without the lines whose template an earlier document holds, and how many those were."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(documents, count_as="n_dropped_lines")
