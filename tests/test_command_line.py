"""The command line: job parameters and mistakes in them; strict dates in a rate schedule."""

import pytest

from tariffwise import jobs
from tariffwise.__main__ import main
from tariffwise.sources.csv import read_rate_schedule


def test_prices_of_one_supplier(spark, data_root, capsys):
    tables = f"{data_root}/sf0.001"
    supplier = jobs.supplier_ranking(spark, tables).first()["name"]
    main(["price_trends", tables, "--set", f"supplier={supplier}"])
    shown = capsys.readouterr().out
    expected = jobs.price_trends(spark, tables, supplier)
    assert shown.count("\n|") == expected.count() + 1


@pytest.mark.parametrize("arguments", [["no_job", "x"], ["price_trends"], ["price_trends", "x", "--set", "colour=red"], ["price_trends", "x", "--set", "supplier"], ["annual_benchmark", "x", "--set", "as_of=soon"]])
def test_mistakes_are_named(arguments):
    with pytest.raises(SystemExit):
        main(arguments)


def test_malformed_date_fails_whichever_columns_are_read(spark, tmp_path):
    (tmp_path / "good.csv").write_text("start_date,utility,std_offer_rate\n2020-01-01,A,0.1\n,B,0.2\n")
    (tmp_path / "bad.csv").write_text("start_date,utility,std_offer_rate\n2020-01-01,A,0.1\n2020-13-01,B,0.2\n")
    assert read_rate_schedule(spark, str(tmp_path / "good.csv")).select("utility").count() == 2
    bad = read_rate_schedule(spark, str(tmp_path / "bad.csv"))
    for read in (bad.count, bad.select("utility").collect, bad.collect):
        with pytest.raises(Exception, match="malformed start_date"):
            read()
