from linesman.__main__ import main
from tests import golden


def test_refresh_command(spark, tmp_path, capsys):
    src = golden.write_golden(spark, str(tmp_path / "src"))
    code = main(["refresh", "--source", src, "--root", str(tmp_path / "root"),
                 "--run-id", "r1", "--as-of", golden.AS_OF])
    assert code == 0
    assert capsys.readouterr().out.strip().endswith("SUCCESS")


def test_report_command(spark, tmp_path):
    src = golden.write_golden(spark, str(tmp_path / "src"))
    assert main(["report", "player_profile", "--source", src, "--out", str(tmp_path / "o")]) == 0
    assert spark.read.parquet(str(tmp_path / "o")).count() == 4
