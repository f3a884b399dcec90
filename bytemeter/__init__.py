"""bytemeter: usage metering for mobile networks on Spark.

Devices report how many bytes each app used on an antenna.  The library
parses those reports from a message stream, keeps 5-minute byte totals per
subscriber, antenna and app, archives every event in an hour-partitioned
Parquet layout, rolls the archive up by hour and reports subscribers whose
hourly usage exceeded their quota.

Everything is written as DataFrame / Structured Streaming plans so that
Catalyst chooses the physical strategy:

* ``bytemeter.functions``  - column expressions (payload decoding, UTC calendar).
* ``bytemeter.operators``  - DataFrame -> DataFrame building blocks.
* ``bytemeter.sources``    - readers and writers (message stream, archive, serving tables).
* ``bytemeter.streaming``  - the live metering and archiving queries.
* ``bytemeter.plans``      - whole jobs and named reports over a table root.
"""

__version__ = "0.1.0"
