"""Table-level jobs: each takes a session and a folder of ``<table>.parquet`` files.

``dataset`` holds the end-to-end preparation job and its command line.
"""
