"""One parse per record, and folds whose time does not grow with the square of a transaction."""

import time

import pytest
from pyspark.sql import functions as F

from eventfold.functions.json import json_text
from eventfold.operators.gather import gather_entities
from eventfold.operators.state import fold_state


def parse_calls(df):
    return df._jdf.queryExecution().optimizedPlan().toString().lower().count("parsejson")


@pytest.mark.parametrize("text, canonical", [
    ('{"a":1e2,"b":[1.0,2.50,-3E0]}', '{"a":100,"b":[1,2.5,-3]}'), ('{"a":"1.0 \\" 2e1"}', '{"a":"1.0 \\" 2e1"}'),
    ("1e2", "100"), ("[]", "[]"), ('{"n-1.0":{"m":-1.0}}', '{"n-1.0":{"m":-1}}')])
def test_equal_numbers_have_one_text_at_any_depth(spark, text, canonical):
    assert spark.range(1).select(json_text(F.try_parse_json(F.lit(text)))).first()[0] == canonical


def test_a_transaction_of_many_entities_folds_in_proportion(spark):
    def seconds(entities):
        fact = F.struct(F.lit("value-assertion").alias("kind"), F.concat(F.lit("e"), (F.col("n") % entities).cast("string")).alias("entity"),
                        F.lit(None).cast("string").alias("namespace"), F.concat(F.lit("f"), (F.col("n") % 2).cast("string")).alias("name"),
                        F.lit(None).cast("string").alias("value_type"), F.col("n").cast("string").alias("value_json"))
        numbers = spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(2 * entities))).alias("n"))
        one = numbers.agg(F.array_sort(F.collect_list(F.struct("n", fact.alias("fact")))).alias("f")).select(F.lit(1).alias("seq"), F.col("f.fact").alias("facts"))
        began = time.time()
        assert gather_entities(one).agg(F.count("fields")).first()[0] == entities
        return time.time() - began

    seconds(101)
    assert seconds(100_001) < 60  # pairing every entity with every fact would take hours
