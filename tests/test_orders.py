"""Report row order, which row-multiset comparisons cannot see."""
from touchline.plans import jobs, steps


def test_single_key_sorts(spark, odd_dir):
    counts = [r.visitor_count for r in jobs.visitors_by_source(spark, odd_dir).collect()]
    assert counts == sorted(counts, reverse=True)
    days = [r.v_date for r in jobs.visitors_by_source_daily(spark, odd_dir).collect()]
    known = [d for d in days if d is not None]
    assert known == sorted(known) and days[len(known):] == [None] * (len(days) - len(known))
    revenue = [r.overall_revenue for r in jobs.organic_source_revenue(spark, odd_dir).collect()]
    known = [v for v in revenue if v is not None]
    assert known == sorted(known, reverse=True) and revenue[len(known):] == [None] * (len(revenue) - len(known))
