"""Registry of streaming jobs by name, used by the CLI."""

from jobtide.operators.groups import fingerprint
from jobtide.sources.raw_store import RawStore
from jobtide.sources.tables import Tables
from jobtide.streaming.demand import RoleDemandStream, SkillDemandStream
from jobtide.streaming.freshness import FreshnessGapStream
from jobtide.streaming.ingest import CatalogStream, ObservationStream
from jobtide.streaming.job import StreamJob
from jobtide.streaming.lifetimes import LifetimeStream

STREAMS = ["catalog", "log", "role-demand", "skill-demand", "lifetimes", "gaps"]


def open_stream(
    name: str,
    tables: Tables,
    folder: str,
    source: str | None = None,
    state_partitions: int | None = None,
) -> StreamJob:
    """Create the named streaming job over `tables`, storing its own tables in `folder`.

    Demand jobs use a snapshot of the catalog and the dictionary until they are reopened.
    """
    match name:
        case "catalog" | "log":
            if source is None:
                raise ValueError(f"the {name} stream needs the name of its source")
            stream_cls = CatalogStream if name == "catalog" else ObservationStream
            return stream_cls(
                tables.spark, folder, RawStore(tables.spark, tables.folder), source
            )
        case "role-demand":
            return RoleDemandStream(
                tables.spark, folder, fingerprint(tables["job_postings"])
            )
        case "skill-demand":
            return SkillDemandStream(tables.spark, folder, tables.dictionary)
        case "lifetimes":
            return LifetimeStream(tables.spark, folder, state_partitions)
        case "gaps":
            return FreshnessGapStream(tables.spark, folder)
    raise ValueError(f"unknown stream {name!r}; choose from {', '.join(STREAMS)}")
