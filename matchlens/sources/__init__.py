"""Reading and writing match tables, legacy exports, JSON documents and report files."""
