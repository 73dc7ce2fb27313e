"""Feature encoding jobs for payments. Every stage is fitted on training rows only."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.categories import CategoryIndex
from txnrisk.operators.features import (
    FEATURE_SETS,
    SCALED_FEATURES,
    FeatureEncoder,
    pack,
)
from txnrisk.operators.partitioning import spread
from txnrisk.operators.scaling import FeatureRanges
from txnrisk.operators.splits import (
    is_train,
    labelled,
    filter_trainable,
    with_decoded_accounts,
    with_split,
)
from txnrisk.plans.inputs import load_model_rows
from txnrisk.schema import FEATURES, TEXT_COLUMNS
from txnrisk.sources.tables import read_feed, read_table
from txnrisk.storage.batches import VersionedFolder, replace_table
from txnrisk.storage.folders import new_folder
from txnrisk.storage.intermediate import create_small_table

_RECODE_SCHEMA = (
    "slot int, column_name string, distinct_indexes bigint, categorical boolean, "
    "test_counts array<bigint>"
)


def category_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Return the index of each timestamp, account, currency and format in the training set."""
    return _fit_index(_load_labelled_payments(spark, tables)).table()


def category_index_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Encode the six text columns of each labelled payment as a vector of category indexes."""
    rows = _load_labelled_payments(spark, tables)
    indexed = _fit_index(rows).transform(rows)
    return indexed.select(
        "txn_id", "data_split", pack(TEXT_COLUMNS).alias("cat_features")
    )


def small_category_recode(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Identify the categorical vector slots and count test rows per category in each.

    Writes `<output>/vectors`, which holds each labelled payment's six indexes as an ML vector
    whose metadata marks the categorical slots for tree models.
    """
    output = output or new_folder(spark, "recoded")
    rows = _load_labelled_payments(spark, tables)
    index = _fit_index(rows)
    assembler = VectorAssembler(inputCols=list(TEXT_COLUMNS), outputCol="cat_features")
    vectors = assembler.transform(index.transform(rows))
    saved_vectors = replace_table(
        vectors.select("txn_id", "data_split", "cat_features"), f"{output}/vectors"
    )

    vocabularies = list(index.vocabularies.values())
    categorical_slots = [
        slot for slot, vocabulary in enumerate(vocabularies) if vocabulary.categorical
    ]
    category_counts = (
        saved_vectors.filter(~is_train())
        .select(F.posexplode(vector_to_array("cat_features")).alias("slot", "code"))
        .filter(F.col("slot").isin(categorical_slots))
        .groupBy("slot", "code")
        .count()
    )
    counts = {(slot, code): count for slot, code, count in category_counts.collect()}
    report = []
    for slot, (name, vocabulary) in enumerate(index.vocabularies.items()):
        codes = range(vocabulary.distinct_indexes + 1)
        test_counts = (
            [counts.get((slot, code), 0) for code in codes]
            if vocabulary.categorical
            else None
        )
        report.append(
            (
                slot,
                name,
                vocabulary.distinct_indexes,
                vocabulary.categorical,
                test_counts,
            )
        )
    return create_small_table(spark, report, _RECODE_SCHEMA)


def minmax_scaled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Build raw and min-max scaled vectors of the banks and amounts, using training set ranges."""
    rows = with_split(filter_trainable(read_table(spark, tables, "payments")))
    ranges = FeatureRanges.fit(rows.filter(is_train()), FEATURES)
    scaled = F.when(F.lit(not ranges.is_empty), F.array(*map(ranges.scaled, FEATURES)))
    return rows.select(
        "txn_id",
        "data_split",
        pack(FEATURES).alias("features"),
        scaled.alias("norm_features"),
    )


def combined_feature_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Build feature vectors of the six category indexes followed by the four scaled features."""
    rows = with_decoded_accounts(load_model_rows(spark, tables, *TEXT_COLUMNS))
    return _assemble_vectors(
        FeatureEncoder.fit(rows.filter(is_train())).transform(rows), "combined"
    )


def all_column_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Build unscaled feature vectors from all ten columns, with text columns indexed."""
    rows = with_decoded_accounts(load_model_rows(spark, tables, *TEXT_COLUMNS))
    return _assemble_vectors(_fit_index(rows).transform(rows), "all")


def encode_feed_with_saved_stages(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit category indexes and scaling ranges on all labelled history, then encode new payments.

    The stages are saved as a new version of `<output>/encoder` and reloaded to transform the feed.
    """
    output = output or new_folder(spark, "encoder")
    history = spread(labelled(read_table(spark, tables, "payments")))
    encoder = FeatureEncoder.fit(with_decoded_accounts(history))
    encoder_path = VersionedFolder(spark, f"{output}/encoder").commit(
        lambda path: encoder.save(spark, path)
    )

    feed = with_decoded_accounts(read_feed(spark, tables, (*TEXT_COLUMNS, *FEATURES)))
    encoded = FeatureEncoder.load(spark, encoder_path).transform(feed)
    return encoded.select(
        "txn_id", pack(TEXT_COLUMNS).alias("cat_features"), *SCALED_FEATURES
    )


def _load_labelled_payments(spark: SparkSession, tables: str) -> DataFrame:
    payments = labelled(read_table(spark, tables, "payments")).select(
        "txn_id", *TEXT_COLUMNS
    )
    return with_split(with_decoded_accounts(spread(payments)))


def _fit_index(rows: DataFrame) -> CategoryIndex:
    return CategoryIndex.fit(rows.filter(is_train()), TEXT_COLUMNS)


def _assemble_vectors(encoded: DataFrame, feature_set: str) -> DataFrame:
    features = pack(FEATURE_SETS[feature_set]).alias("features")
    return encoded.select("txn_id", "data_split", features, "label")
