"""Tests for the corpus job CLI, using a synthetic page."""

import pytest

from heliotally.llm.cli import main
from tests.llm.corpus import pages


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    page = (1, "http://a.test/", "<nav>Menu</nav><p>Some text.")
    pages(spark, [page]).write.parquet(str(tmp_path / "pages.parquet"))
    output_path = str(tmp_path / "texts")
    argv = ["page-texts", "--data", str(tmp_path), "--output", output_path]
    main(argv)
    with pytest.raises(SystemExit, match="exists already"):
        main(argv)
    assert spark.read.parquet(output_path).collect() == [
        (1, "http://a.test/", "Some text.", 10)
    ]


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "page-texts The main text of each web page." in " ".join(
        capsys.readouterr().out.split()
    )
