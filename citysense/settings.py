"""Constants shared by the jobs.

Values here describe the sensor network and its data formats, not tuning.
"""

# Broker topic that carries sensor readings as JSON messages.
READINGS_TOPIC = "obs-stream"

# SQL LIKE patterns of the air-quality sensors kept by the enrichment job:
# every chemical sensor, and the particle counts of the Alphasense OPC-N2.
AIR_QUALITY_PATTERNS = ("chemsense.%", "alphasense.opc_n2.pm%")

# Width of one observation-table chunk, in the units of `ts` (epoch seconds).
CHUNK_WIDTH = 1_800_000

# Timestamp layout of the archive digest files (UTC).
DIGEST_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"

# Text the digest writes for a value that is not available.
DIGEST_MISSING = "NA"

# Page size of the sensor API feed.
FEED_PAGE_SIZE = 5000

# Fact columns of the observations table, in order.
OBSERVATION_COLUMNS = (
    "ts", "vsn", "sensor_path", "value_hrf", "hrf_unit", "lat", "lon", "community_area",
)

# Dimension tables up to this many rows are broadcast to every task; larger
# ones are joined with a shuffle. A session can change the bound with the
# setting below.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_ROWS_SETTING = "citysense.broadcast.maxRows"
