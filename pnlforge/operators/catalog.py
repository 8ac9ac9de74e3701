"""Product catalogue: cards collected from every landed page.

Pages are landed in any order and a large seller's catalogue can span several
listings, so nothing depends on page order: cards are unnested with a generator
and grouped by ``(tenant, sku, subject)``, a key that spreads a big seller's
catalogue over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_SIZE = 100
"""Cards per full catalogue page; a shorter page ends a listing."""


def card_entries(pages: DataFrame) -> DataFrame:
    """One row per card entry on every page, repeats included."""
    return pages.select("tenant", "page_id", F.inline("cards")).select(
        "tenant", "page_id", F.col("nmID").alias("sku"), F.col("subjectName").alias("subject"),
    )


def catalog_cards(pages: DataFrame) -> DataFrame:
    """Distinct ``(tenant, sku, subject)`` cards and the pages they occur on."""
    return (
        card_entries(pages)
        .where(F.col("sku").isNotNull())
        .groupBy("tenant", "sku", "subject")
        .agg(F.countDistinct("page_id").alias("pages"))
    )


def duplicate_cards(pages: DataFrame) -> DataFrame:
    """SKUs occurring more than once in a seller's pages."""
    return (
        card_entries(pages)
        .where(F.col("sku").isNotNull())
        .groupBy("tenant", "sku")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("page_id").alias("pages"),
            F.countDistinct("subject").alias("subjects"),
        )
        .where(F.col("occurrences") > 1)
    )


def card_page_chain(pages: DataFrame) -> DataFrame:
    """Per seller: pages, cards, repeats and whether the listing looks complete."""
    per_page = pages.select(
        "tenant", "page_id",
        F.greatest(F.coalesce(F.size("cards"), F.lit(0)), F.lit(0)).alias("entries"),
        F.col("cursor.updatedAt").alias("cursor_at"),
        F.col("cursor.nmID").alias("cursor_sku"),
    )
    page_stats = per_page.groupBy("tenant").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("entries").cast("bigint").alias("cards"),
        F.sum(F.when(F.col("entries") < PAGE_SIZE, 1).otherwise(0)).cast("bigint")
        .alias("short_pages"),
        F.max(F.when(F.col("cursor_sku").isNotNull(),
                     F.struct("cursor_at", "page_id", "cursor_sku"))).alias("last"),
    )
    entries = card_entries(pages)
    distinct_pairs = (
        entries.select("tenant", "sku", "subject").distinct()
        .groupBy("tenant").agg(F.count(F.lit(1)).alias("pairs"),
                               F.count("sku").alias("pairs_with_sku"))
    )
    distinct_skus = (
        entries.where(F.col("sku").isNotNull()).select("tenant", "sku").distinct()
        .groupBy("tenant").agg(F.count(F.lit(1)).alias("distinct_skus"))
    )
    return (
        page_stats.join(distinct_pairs, "tenant", "left")
        .join(distinct_skus, "tenant", "left")
        .select(
            "tenant", "pages", "cards",
            F.coalesce("distinct_skus", F.lit(0)).cast("bigint").alias("distinct_skus"),
            (F.col("cards") - F.coalesce("pairs", F.lit(0))).cast("bigint").alias("repeated_cards"),
            "short_pages",
            (F.col("short_pages") >= 1).alias("complete"),
            F.col("last.cursor_sku").alias("last_cursor_sku"),
        )
    )


def idle_cards(cards: DataFrame, facts: DataFrame) -> DataFrame:
    """Catalogue SKUs of a seller with no settlement line at all."""
    sold = facts.where(F.col("sku").isNotNull()).select("tenant", "sku").distinct()
    return (
        cards.join(sold, ["tenant", "sku"], "left_anti")
        .groupBy("tenant", "sku")
        .agg(F.countDistinct("subject").alias("subjects"))
    )


__all__ = [
    "PAGE_SIZE", "card_entries", "catalog_cards", "duplicate_cards", "card_page_chain",
    "idle_cards",
]
