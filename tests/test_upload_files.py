from spokehouse.sources.files import Folder
from spokehouse.sources.upload_files import list_uploads
from tests.building import write_uploads


def test_list_uploads_avoids_per_file_jvm_calls(spark, tmp_path, monkeypatch):
    names = sorted(f"{n}.csv" for n in range(300))
    folder = write_uploads(tmp_path, {f"upload={name}/part-0": [] for name in names})
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", record_and_send)
    assert [file.name for file in list_uploads(spark, folder)] == names
    assert 0 < sum(command.startswith("c\n") for command in commands) < len(names) / 3


def test_folder_paths_lists_files_recursively(spark, tmp_path):
    write_uploads(
        tmp_path,
        dict.fromkeys(["a.csv", "_b.csv", "c/.d", "c/e/f/g h%.csv", "c/i\nj, k"], []),
    )
    (tmp_path / "empty/inside").mkdir(parents=True)
    for relative_path, expected_count in {
        "": 5,
        "c": 3,
        "a.csv": 1,
        "empty": 0,
        "empty/inside": 0,
        "absent": 0,
    }.items():
        folder = Folder(spark, str(tmp_path / relative_path))
        assert (
            folder.paths() == [file.path for file in folder.files()]
            and len(folder.paths()) == expected_count
        )
