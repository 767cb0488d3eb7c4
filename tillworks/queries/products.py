"""Product performance and market basket queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import co_purchases, product_network, products, top_pairs
from tillworks.sources.parquet import read_shop


def products_returned_more_than_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with more units returned than purchased."""
    return products.products_returned_more_than_sold(read_shop(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned units as a share of total unit volume for each category."""
    return products.return_rate_by_category(read_shop(spark, data_dir))


def product_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sold products, grouped by name, by revenue within each category."""
    return products.product_rank_in_category(read_shop(spark, data_dir))


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, buyers, revenue, margin and rank for each product."""
    return products.product_scorecard(read_shop(spark, data_dir))


def discount_band_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount cost by category and discount band."""
    return products.discount_band_results(read_shop(spark, data_dir))


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate extra units per order line for each discount point, by subcategory."""
    return products.discount_response(read_shop(spark, data_dir))


def returns_matched_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each returned line to its most likely original purchase."""
    return products.returns_matched_to_purchases(read_shop(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 product pairs most often bought in the same order."""
    return top_pairs.products_bought_together(read_shop(spark, data_dir))


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 50 most frequent pairs by pruning rarely sold products."""
    return top_pairs.approx_frequent_pairs(read_shop(spark, data_dir))


def product_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top five co-purchased products, with confidence and lift."""
    return co_purchases.product_companions(read_shop(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets of two to four products that appear in at least five orders."""
    return co_purchases.frequent_product_sets(read_shop(spark, data_dir))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of products connected by frequent co-purchases."""
    return product_network.product_affinity_groups(read_shop(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return product_network.product_centrality(read_shop(spark, data_dir))
