"""The command line runs the feature job into a named table."""

from churnflow.__main__ import main
from churnflow.sources.workspace import new_folder, unique_name


def test_features_command(spark, small):
    table = unique_name("cli_features")
    main(["features", "--events", f"{small}/listen_log.parquet", "--table", table,
          "--location", new_folder(spark, "cli-features")])
    assert spark.table(table).count() > 0
    assert spark.table(table).columns[:3] == ["userid", "gender", "last_level"]
