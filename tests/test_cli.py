import os

from marquee.__main__ import main
from marquee.sources.tables import read_table


def test_nightly_from_the_command_line(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    main(["nightly", "--input", root, "--warehouse", scratch, "--as-of", "2025-01-15"])
    fact = read_table(spark, scratch, "gold", "fact_event_details")
    assert fact.count() > 0
    assert {r.load_date.isoformat() for r in fact.select("load_date").distinct().collect()} == {"2025-01-15"}
    main(["audit", "--warehouse", scratch])
    assert read_table(spark, scratch, "audit", "not_null").count() == 3
