import os

from sparklab.streaming.logs import _Reader, follow_logs, growing_lines


def test_finished_lines_arrive_once(spark, tmp_path):
    logs, sink, checkpoint = (str(tmp_path / name) for name in ("logs", "lines", "checkpoint"))
    os.mkdir(logs)
    whole, so_far = {"a.log": b"", "b.log": b"", "other.txt": b"not a log\n"}, {}
    steps = [("a.log", "one\n\ntw".encode()), ("other.txt", b""), ("a.log", "o é\r\n thr".encode()), ("b.log", b"no line feed yet"),
             ("a.log", b"ee \nrest"), ("b.log", b"\n\xff\n")]
    for number, (name, more) in enumerate(steps):
        whole[name] += more
        with open(f"{logs}/{name}", "ab") as file:
            file.write(whole[name] if name == "other.txt" else more)
        if number % 2:  # each stream is a restart from the checkpoint; it takes parts of four bytes
            follow_logs(spark, logs, sink, checkpoint, {"availableNow": True}, part_bytes="4").awaitTermination()
            rows = [(r.file, r.byte_offset, r.text) for r in spark.read.parquet(sink).collect()]
            for name in ("a.log", "b.log"):
                lines, at = whole[name].split(b"\n")[:-1], 0
                for line in lines:
                    so_far[name, at] = line.decode("utf-8", "replace")
                    at += len(line) + 1
            assert len(rows) == len(so_far) and {(f, o): t for f, o, t in rows} == so_far
    assert growing_lines(spark, logs).isStreaming


def test_parts_of_any_size_hold_the_same_lines(tmp_path, monkeypatch):
    data = b"\n".join([b"x" * n for n in (0, 3, 50, 1, 0, 0, 7, 20)]) + b"\n"
    (tmp_path / "a.log").write_bytes(data + b"unfinished")
    for block in (1, 5, 1000):
        monkeypatch.setattr("sparklab.streaming.logs._BLOCK", block)
        for size in (1, 2, 9, 64, 1000):
            reader = _Reader(str(tmp_path), ".log", size)
            end = reader.latestOffset()
            assert end == {"a.log": len(data)}
            parts = [b for p in reader.partitions({}, end) for b in reader.read(p)]
            assert "".join(t + "\n" for b in parts for t in b.column("text").to_pylist()).encode() == data
            offsets = [o for b in parts for o in b.column("byte_offset").to_pylist()]
            assert offsets == [0, *(i + 1 for i, c in enumerate(data[:-1]) if c == 10)]
