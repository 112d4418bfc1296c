"""centrum: k-means, convergence tracking and silhouette scoring on Spark DataFrames.

The package turns raw text inputs (point-file lines, centroid files, cluster-list
files, feature vectors) into typed tables, fits Lloyd's k-means from caller-chosen
start centroids with integer-truncated means, labels points, merges per-cluster
statistics and scores clusterings with exact or sampled silhouettes.

Modules:

- ``centrum.functions``  column expressions: text parsing rules and distances
- ``centrum.sources``    readers and validators for every input format
- ``centrum.sinks``      text and table writers
- ``centrum.operators``  assignment, statistics, drift and silhouette operators
- ``centrum.plans``      end-to-end jobs: configured runs, resume, ingest, vectors
- ``centrum.streaming``  Structured Streaming versions of the ingest and labelling jobs
"""

__version__ = "0.1.0"
