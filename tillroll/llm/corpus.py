"""Map input document columns to fixed internal names so they cannot collide with an operator's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import repartition_if_small
from tillroll.validation import require_columns

# Composite key that identifies a document even with null or duplicate ids. Rows with the same key are duplicates.
ROW_KEY = ["id", "text_hash"]
# Replaces null ids so that they sort last.
MAX_ID = 2**63 - 1


class Corpus:
    """A DataFrame wrapper whose `rows` uses the given column aliases (`text="body"`) and positional names otherwise."""

    def __init__(self, docs: DataFrame, **column_mapping: str) -> None:
        require_columns("the input", docs, *column_mapping.values())
        alias_by_name = {name: alias for alias, name in column_mapping.items()}
        self._names = {
            alias_by_name.get(name, f"_c{index}"): name
            for index, name in enumerate(docs.columns)
        }
        self.rows = docs.toDF(*self._names)

    def keyed(self) -> DataFrame:
        """Return `rows` with the `ROW_KEY` columns added."""
        return self.rows.withColumns(
            {
                "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)),
                "text_hash": F.xxhash64(text_bytes()),
            }
        )

    def bodies(self) -> DataFrame:
        """Return `ROW_KEY` and the text as UTF-8 bytes (`body`), repartitioned if needed to use all cores."""
        return repartition_if_small(
            self.keyed().select(*ROW_KEY, text_bytes().alias("body"))
        )

    def join(self, results_df: DataFrame, how: str) -> DataFrame:
        """Join the keyed rows to a narrow DataFrame that has one row per `ROW_KEY`.

        That DataFrame grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting the texts.
        """
        return self.keyed().join(results_df.hint("shuffle_hash"), ROW_KEY, how)

    def restore(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Select the input columns under their original names, then `added_cols`, which replace same-named columns."""
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in added_cols
        ]
        return df.select(*original_cols, *added_cols)


def text_bytes(text_col: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")
