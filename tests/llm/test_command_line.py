import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import colophon
from tests.llm.corpora import write_data_folder, make_document_table, generate_text


def test_query_runs_without_library_on_worker_pythonpath(tmp_path, monkeypatch):
    data_dir = write_data_folder(
        tmp_path, documents=make_document_table([(1, generate_text(30, 1)), (2, None)])
    )
    root = str(Path(colophon.__file__).parents[1])
    script = f"import sys; sys.path.append({root!r}); import colophon.llm.__main__ as m; m.main()"
    monkeypatch.delenv("PYTHONPATH", raising=False)
    command = [
        sys.executable,
        "-c",
        script,
        "sentencepiece_codec",
        data_dir,
        "--output",
        "ids",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, capture_output=True, timeout=300)
    assert pq.read_table(tmp_path / "ids")["round_trip"].to_pylist() == [True, True]
