"""Suggest product types for stock codes that are not in the lookup table."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    isnull,
    lit,
    log1p,
    map_from_arrays,
    regexp_extract_all,
    struct,
    try_element_at,
    upper,
    when,
)

from tallyhouse.functions.lines import is_cancelled_invoice, signed_amount
from tallyhouse.functions.measures import money_sum, integer_sum
from tallyhouse.functions.text import is_product_number
from tallyhouse.models.dimensions import MERCHANDISE, with_product_type
from tallyhouse.sources.scratch import materialize

_TEXT_FEATURES = 4096
_REG_PARAM = 0.003


def suggest_types(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predict the most likely type and its probability for each staged code not in the lookup.

    Codes in the lookup are labelled with their own type, and unlisted product numbers are labelled
    as merchandise. Class weights are balanced, so a product number whose text and usage resemble a
    voucher is still classified as one. `merchandise_probability` is the probability that a code
    needs no lookup entry, which is often more reliable than the suggested type.
    """
    codes = materialize(with_product_type(_build_code_profiles(staged), lookup))
    is_training_row = ~col("is_merchandise") | is_product_number("stock_code")
    class_counts = dict(
        codes.filter(is_training_row).groupBy("product_type").count().collect()
    )
    classes = sorted(class_counts) or [MERCHANDISE]

    if len(classes) == 1:
        predictions = codes.withColumn("odds", lit([1.0]))
    else:
        codes = _with_features(codes)
        label = array_position(lit(classes), col("product_type")).cast("int") - 1
        weight = get(
            lit([1 / class_counts[class_name] for class_name in classes]), label
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=_REG_PARAM,
            standardization=False,
        )
        model = estimator.fit(
            codes.filter(is_training_row).withColumns(
                {"label": label, "weight": weight}
            )
        )
        predictions = model.transform(codes).withColumn(
            "odds", vector_to_array(col("probability"))
        )

    top_prediction = array_max(arrays_zip("odds", lit(classes).alias("type")))
    merchandise_prob = try_element_at(
        map_from_arrays(lit(classes), "odds"), lit(MERCHANDISE)
    )
    return predictions.filter("is_merchandise").select(
        "stock_code",
        "description",
        top_prediction["type"].alias("suggested_type"),
        top_prediction["odds"].alias("confidence"),
        coalesce(merchandise_prob, lit(0.0)).alias("merchandise_probability"),
        "line_count",
        "net_revenue",
    )


def _build_code_profiles(staged: DataFrame) -> DataFrame:
    """Compute each code's most frequent description, totals and mean `usage` features."""
    usage_features = [
        log1p(F.abs("unit_price")),
        log1p(F.abs("quantity")),
        is_cancelled_invoice(),
        col("quantity") < 0,
        F.abs("quantity") == 1,
        col("unit_price") <= 0,
        isnull("customer_id"),
    ]
    sums = array(*(F.sum(feature.cast("double")) for feature in usage_features))
    means = [
        F.sum(col("sums")[i]) / F.sum("line_count") for i in range(len(usage_features))
    ]
    description_candidate = when(
        col("description") != "", struct("line_count", "description")
    )
    return (
        staged.groupBy("stock_code", "description")
        .agg(
            count("*").alias("line_count"),
            money_sum(signed_amount()).alias("net_revenue"),
            sums.alias("sums"),
        )
        .groupBy("stock_code")
        .agg(
            F.max(description_candidate)["description"].alias("description"),
            integer_sum("line_count").alias("line_count"),
            money_sum("net_revenue").alias("net_revenue"),
            array(*means).alias("usage"),
        )
    )


def _terms() -> Column:
    """Tokenize code and description into words and letter trigrams, so `FEE` matches `LATEFEE`."""
    text = upper(concat_ws(" ", "stock_code", "description"))
    word_regex = r"(\p{L}+)"
    trigram_regex = r"(?=(\p{L}{3}))"
    return concat(
        *(
            regexp_extract_all(text, lit(pattern))
            for pattern in (word_regex, trigram_regex)
        )
    )


def _with_features(codes: DataFrame) -> DataFrame:
    codes = codes.withColumns(
        {"terms": _terms(), "usage": array_to_vector(col("usage"))}
    )
    for transformer in (
        HashingTF(
            inputCol="terms",
            outputCol="counts",
            numFeatures=_TEXT_FEATURES,
            binary=True,
        ),
        Normalizer(inputCol="counts", outputCol="wording"),
        VectorAssembler(inputCols=["wording", "usage"], outputCol="features"),
    ):
        codes = transformer.transform(codes)
    return codes
