from civicmill import cli
from civicmill.llm.__main__ import build_parser
from tests.helpers import collect_sorted_tuples


def test_job_applies_cli_options_and_writes_output(spark, data_root, tmp_path):
    argv = [
        "balanced_shards",
        "--data",
        str(data_root / "sf0.001"),
        "--output",
        str(tmp_path),
        "--shards",
        "2",
    ]
    cli.run_job(spark, build_parser().parse_args(argv))
    output_df = spark.read.parquet(str(tmp_path / "results/balanced_shards"))
    assert collect_sorted_tuples(output_df.select("shard").distinct()) == [(0,), (1,)]
