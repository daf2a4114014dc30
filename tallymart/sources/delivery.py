"""Write uploads stored as table rows to an inbox, one CSV file per row."""

import posixpath
import uuid
from collections.abc import Iterable
from functools import partial

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallymart.session import runs_on_executors
from tallymart.sources.folders import Folder
from tallymart.sources.uploads import build_upload_path


def deliver_uploads(
    uploads_df: DataFrame, inbox: str, path: Column | None = None
) -> None:
    """Write each row's ``content`` on the executors, moving files into place once complete.

    Spark's writers cannot set file names, so Arrow is used when it can access the file system.
    Otherwise, Spark writes each upload as a partition directory named after the file.
    """
    folder = Folder(uploads_df.sparkSession, inbox)
    folder.make()
    path = build_upload_path() if path is None else path
    files = uploads_df.select(path.alias("upload"), F.coalesce("content", F.lit("")))
    if (arrow_location := folder.through_arrow()) is None:
        output_df = files.withColumns(
            {
                "folder": F.regexp_extract("upload", "(.*)/", 1),
                "upload": F.substring_index("upload", "/", -1),
            }
        )
        output_df.write.mode("append").partitionBy("folder", "upload").text(folder.uri)
    else:
        files.foreachPartition(partial(_write_files, *arrow_location))


@runs_on_executors
def _write_files(store: FileSystem, root: str, files: Iterable[Row]) -> None:
    last_created_dir = None
    for path, content in files:
        target_path = f"{root}/{path}"
        if (parent_dir := posixpath.dirname(target_path)) != last_created_dir:
            store.create_dir(last_created_dir := parent_dir)
        # Stage the file in its target directory so tasks do not contend for the root directory.
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
        with store.open_output_stream(temp_path) as stream:
            stream.write(content.encode())
        store.move(temp_path, target_path)
