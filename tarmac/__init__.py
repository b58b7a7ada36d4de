"""tarmac: flight on-time analytics on Spark DataFrames and Structured Streaming.

The package is organised as

* ``functions`` - column expressions (parsing of raw text, record codecs, statistics helpers);
* ``sources``   - readers that turn raw CSV text, zip archives, message topics and JSON items
                  into typed DataFrames;
* ``operators`` - DataFrame-to-DataFrame building blocks (traffic, delay statistics, rankings,
                  itinerary search, distribution fits, keyed-table maintenance, nested items);
* ``sinks``     - writers for keyed tables, text rankings and external key-value stores;
* ``plans``     - end-to-end jobs that read the input tables of a data folder and return results;
* ``streaming`` - the same questions kept current over record streams.
"""

__version__ = "0.1.0"
