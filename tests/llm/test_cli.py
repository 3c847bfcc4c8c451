"""End-to-end tests of the text CLI, from a synthetic corpus to token ids and back."""

import pytest

from fleetgauge.llm import cli, queries
from fleetgauge.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import to_multiset, documents


def test_cleans_encodes_and_decodes_documents(spark, tmp_path):
    rows = [(1, "Kept text."), (2, "Kept  text."), (3, "A leaked answer here")]
    documents(spark, rows).write.parquet(f"{tmp_path}/0")
    documents(spark, [(1, "leaked answer")]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark"
    )
    model_option = f"--model {resolve_tokenizer_path(queries.PIECE_MODEL)}"
    decontaminate = f"decontaminate --benchmark {tmp_path}/benchmark --remove spans"
    for step, command in enumerate(
        [
            "drop-exact",
            decontaminate,
            f"encode {model_option}",
            f"decode {model_option}",
        ]
    ):
        assert (
            cli.main(
                f"{command} {tmp_path}/{step} --output {tmp_path}/{step + 1}".split()
            )
            == 0
        )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/4")) == {
        (1, "Kept text."): 1,
        (3, "A  here"): 1,
    }


@pytest.mark.parametrize(
    "name", [function.__name__.replace("_", "-") for function in cli.COMMANDS]
)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert f"fleetgauge.llm {name}" in capsys.readouterr().out
