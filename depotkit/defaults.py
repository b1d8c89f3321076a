"""Default business settings for jobs, which callers can override."""

from datetime import datetime

# Jobs never read the system clock, so reruns are reproducible. This is the default as-of time for
# Python callers; the CLI always requires an explicit value.
AS_OF = datetime(2024, 7, 1)
AS_OF_DATE = AS_OF.date()

# Locations numbered below this are stocking branches; the others hold damaged goods.
LOCATION_THRESHOLD = 90

# Recipient addresses for internal notifications.
OPERATIONS_MAILBOX = "operations@example.com"
PURCHASING_MAILBOX = "purchasing@example.com"
RECEIVABLES_MAILBOX = "receivables@example.com"
