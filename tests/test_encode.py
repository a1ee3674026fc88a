"""Encoders round-trip through the decoders."""

from pyspark.sql import functions as F

from eventfold.operators.decode import classify_actions, classify_transactions
from eventfold.operators.encode import encode_actions, encode_transactions
from eventfold.plans.common import valid_actions, valid_transactions


def test_actions_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    typed = valid_actions(spark, folder, ["seq", "owner_id", "type", "text", "id"])
    again = classify_actions(encode_actions(typed))
    assert again.filter(F.col("reason").isNotNull()).count() == 0
    assert sorted(again.select("seq", "owner_id", "type", "text", "id").collect()) == sorted(typed.collect())


def test_transactions_round_trip(spark, data_dir):
    folder = f"{data_dir}/odd"
    typed = valid_transactions(spark, folder, ["seq", "tx_key", "owner_id", "facts"])
    again = classify_transactions(encode_transactions(typed))
    assert again.filter(F.col("reason").isNotNull()).count() == 0
    assert sorted(again.select("seq", "tx_key", "owner_id", "facts").collect()) == sorted(typed.collect())
