"""Loading lexicons of ``term/flag/category`` lines.

Flag ``1`` marks a prefix term; any other non-empty flag an exact term; an
empty flag skips the line. Terms and categories are kept exactly as written,
and repeated entries each count. A lexicon of any size is stored once as a table;
Spark picks the join that matches it from the table's size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlex.session import materialize

DEFAULT_FILE = "lexicon/full_16.dic"

# Characters a token can never hold: deleted or turned into separators by the tokenizer.
UNMATCHABLE_PATTERN = r"[ \t\-+`.~@$#&%;=*^!':(),?{}\[\]_\\/\"]"


def lexicon_entries(lines: DataFrame, file: str = DEFAULT_FILE) -> DataFrame:
    """Entries of one lexicon file: (file_name, line_no, term, is_prefix, category).

    Lines with an empty flag are skipped. A line with fewer than three parts
    or an empty term fails the job when the rows are read.
    """
    mine = lines.where(F.col("file_name") == file)
    parts = F.split(F.col("line"), "/", -1)
    bad = (F.size(parts) < 3) | ((F.get(parts, 1) != "") & (F.get(parts, 0) == ""))
    message = F.concat(F.lit(f"bad lexicon line in {file} at line "), F.col("line_no").cast("string"))
    term = F.when(bad, F.raise_error(message).cast("string")).otherwise(F.get(parts, 0))
    return (mine.select("file_name", F.col("line_no").cast("int").alias("line_no"),
                        term.alias("term"), F.get(parts, 1).alias("_flag"),
                        F.get(parts, 2).alias("category"))
            .where(F.coalesce(F.col("_flag"), F.lit("?")) != "")
            .select("file_name", "line_no", "term", (F.col("_flag") == "1").alias("is_prefix"),
                    "category"))


def lexicon_rejects(lines: DataFrame) -> DataFrame:
    """Lines of every lexicon file that are skipped or can never match a token."""
    parts = F.split(F.col("line"), "/", -1)
    term, flag = F.get(parts, 0), F.get(parts, 1)
    unmatchable = term.rlike(UNMATCHABLE_PATTERN) | (F.lower(term) != term)
    reason = F.when(flag == "", "empty_flag").when(unmatchable, "unmatchable")
    return (lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line",
                         reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


@dataclass(frozen=True)
class Lexicon:
    """A loaded lexicon: its entries as a stored table, and the lengths of its terms."""

    entries: DataFrame
    lengths: tuple[int, ...]          # distinct term lengths, in characters


def load_lexicon(spark: SparkSession, lines: DataFrame, file: str = DEFAULT_FILE) -> Lexicon:
    """Validate and store one lexicon file; a missing file or a bad line raises.

    Only the distinct term lengths, at most as many as the longest term has
    characters, come to the driver.
    """
    entries = materialize(lexicon_entries(lines, file), "lexicon-entries")
    lengths = sorted(r.n for r in entries.select(F.length("term").alias("n")).distinct().collect())
    if not lengths and lines.where(F.col("file_name") == file).limit(1).count() == 0:
        raise FileNotFoundError(f"lexicon file {file!r} not found")
    return Lexicon(entries, tuple(lengths))
