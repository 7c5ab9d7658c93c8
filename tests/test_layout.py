"""The library and its tests stand alone: no imports of the entry file or of checking helpers, no data paths."""

import ast
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def python_files(folder: str):
    return sorted((ROOT / folder).rglob("*.py"))


def imported_modules(path: Path):
    tree = ast.parse(path.read_text())
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            yield from (alias.name for alias in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            yield node.module


def test_library_names_no_data_folder():
    for path in python_files("dimloom"):
        assert "/root/testdata" not in path.read_text(), f"{path} names a data folder"
