"""Output ports: export a table to consumers in several file formats, each at a stable path.

<store>/ports/<table>/<format>/part-*        current files, read by consumers
<store>/exports/<table>/<id>/former/         backup of the files replaced by that export
"""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablewright.errors import DeclarationError
from tablewright.frames import Schema
from tablewright.session import run_concurrently, materialized
from tablewright.sources.formats import FILE_OPTIONS
from tablewright.sources.store import Store


def port_folder(store: Store, name: str, port: str) -> str:
    """Return the directory that consumers read for one output port of a table."""
    return f"{store.root.path}/ports/{name}/{port}"


def export(
    store: Store, name: str, df: DataFrame, ports: Sequence[str]
) -> dict[str, str]:
    """Overwrite each port (`parquet`, `orc`, `csv`, `json`) with `df` and return the directories by port.

    `df` is computed once, and all ports are staged before any is replaced, so a failed write leaves them all
    unchanged. Each is then swapped in by a rename, and its previous contents are kept as a backup. If the job
    is interrupted during the renames, rerun the export to recover.
    """
    if unknown_formats := sorted(set(ports) - set(FILE_OPTIONS)):
        raise DeclarationError(
            f"unknown formats {unknown_formats}; choose from {sorted(FILE_OPTIONS)}"
        )
    root = store.root
    export_dir = f"exports/{name}/{uuid.uuid4().hex}"

    def stage_port(source_df: DataFrame, port: str) -> None:
        source_df.write.format(port).options(**FILE_OPTIONS[port]).save(
            f"{root.path}/{export_dir}/next/{port}"
        )

    with materialized(df) as source_df:
        staged_ports = run_concurrently(
            store.spark, {port: partial(stage_port, source_df, port) for port in ports}
        )
    for port in staged_ports:
        if root.has(port_dir := f"ports/{name}/{port}"):
            root.rename(port_dir, f"{export_dir}/former/{port}")
        root.rename(f"{export_dir}/next/{port}", port_dir)
    return {port: port_folder(store, name, port) for port in ports}


def read_port(store: Store, name: str, port: str, schema: Schema) -> DataFrame:
    """Read the current contents of a port with the declared schema."""
    return store.spark.read.load(
        port_folder(store, name, port), port, schema, **FILE_OPTIONS[port]
    )
