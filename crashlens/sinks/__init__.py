"""Writing tables and publishing configured results."""

from crashlens.sinks.writers import (
    FORMATS,
    PublishTarget,
    publish,
    published_counts,
    read_written,
    validate_targets,
    write_table,
)

__all__ = ["FORMATS", "PublishTarget", "publish", "published_counts", "read_written", "validate_targets", "write_table"]
