"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io


from lexispark.operators import neighbours as nb
from lexispark.plans import text_jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_top_k_trims_before_the_shuffle(spark):
    cands = spark.createDataFrame(
        [(i % 7, f"w{i}", float(i), i) for i in range(200)], "_key long, _word string, _sim double, _skey long"
    )
    plan = _plan(nb.merge_top_k(cands, 10))
    assert "WindowGroupLimit" in plan


def test_vocabulary_counts_aggregate_before_exchange_and_prune_columns(spark, small_dir):
    plan = _plan(text_jobs.vocabulary_counts(spark, small_dir))
    assert "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan
