"""Readers and writers.

* ``tables``     - the Parquet input tables.
* ``text``       - text files to one row per line.
* ``csv_dump``   - headerless CSV dump lines to typed rows, with checks.
* ``json_lines`` - JSON Lines records to typed rows, keeping bad lines aside.
* ``feeds``      - multi-line JSON vulnerability feed documents.
* ``sinks``      - JSON Lines output, optionally as a single file.
* ``versioned``  - a keyed table written as numbered versions with a commit log.
* ``nodes``      - labelled, keyed node tables on top of ``versioned``.
"""
