"""capflow: Spark jobs for robot-demonstration capture sessions.

The package loads pose-tracker and gripper telemetry, syncs JSON session
manifests from layered storage, cleans and merges session and operator
documents, explores schemaless manifests and rolls everything up into daily
operator and rig KPIs. Every public operator is a ``DataFrame -> DataFrame``
function; jobs in :mod:`capflow.plans` wire them to tables on storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
