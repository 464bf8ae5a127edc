from tallyworks.llm import cli
from tests.llm.corpus import collect_sorted_by_id, documents


def run(spark, command, input_path, output_path, *options):
    cli.main(
        list(
            map(
                str, [command, "--input", input_path, "--output", output_path, *options]
            )
        )
    )
    return collect_sorted_by_id(spark.read.parquet(str(output_path)))


def test_encode_decode_round_trip(spark, tmp_path):
    documents(spark, ["Ein Text.", None]).write.parquet(str(tmp_path / "docs"))
    run(spark, "encode", tmp_path / "docs", tmp_path / "ids")
    assert [
        row.decoded
        for row in run(spark, "decode", tmp_path / "ids", tmp_path / "texts")
    ] == ["Ein Text.", ""]


def test_score_reuses_saved_model(spark, tmp_path):
    docs_path = tmp_path / "docs"
    model_args = ("--model", tmp_path / "a model")
    documents(spark, ["a b a b", "b c"]).write.parquet(str(docs_path))
    first_result = run(
        spark,
        "score",
        docs_path,
        tmp_path / "first",
        *model_args,
        "--train-on",
        docs_path,
        "--order",
        2
    )
    assert (
        run(spark, "score", docs_path, tmp_path / "second", *model_args) == first_result
    )
