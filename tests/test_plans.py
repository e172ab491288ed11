"""Physical plans: no Python in the report hot path, one shuffle for the retailer
report, a top-k instead of a full sort, and filters and columns pushed to the scan."""

from shoptalk.plans import reports as R


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_retailer_report_plan(spark, sf001):
    plan = plan_of(R.retailer_mentions_job(spark, sf001))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "TakeOrderedAndProject" in plan
    assert "IsNotNull(text)" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_no_report_evaluates_python(spark, sf001):
    for n, spec in R.REPORTS.items():
        job = getattr(R, f"{spec.name}_job")
        assert "Python" not in plan_of(job(spark, sf001)), spec.name


def test_hashtag_report_prunes_nested_columns(spark, sf001):
    plan = plan_of(R.top_hashtags_job(spark, sf001))
    assert "user" not in plan.split("ReadSchema:")[1].split("\n")[0]
