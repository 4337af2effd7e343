"""Batch jobs as DataFrame transforms, one module per kind of data.

Next to each module, a ``<module>_sql`` folder holds DuckDB SQL that states
what some of its queries return, over tables named as the inputs
(``visit_log``, ``vacancies``, ``posts``, ``device_messages``). The test suite
runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def sql_text(module: str, name: str) -> str:
    """Text of ``<module>_sql/<name>.sql`` shipped beside ``tally.plans.<module>``."""
    return resources.files(__name__).joinpath(f"{module}_sql", f"{name}.sql").read_text("utf-8")
