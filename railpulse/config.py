"""Domain constants used as default keyword arguments throughout the library."""

# Word the post stream tracks, matched as a whole word in any letter case.
TRACKED_KEYWORD = "railario"

# Word stems that mark a post as a complaint (substring match on lower-cased,
# cleaned text): ritard, guast, cancellazion, cancellat, soppress, fermo, fermi.
COMPLAINT_STEMS = ("ritard", "guast", "cancellazion", "cancellat", "soppress", "fermo", "fermi")

# Operator code of the rail operator studied, as carried by board entries.
OPERATOR_CODE = 63

# Kind of measure that the regional sensor export uses for rain.
RAIN_OPERATOR_ID = 4

# Train hours are reported this many hours after the clock hour they were seen in.
TRAIN_HOUR_SHIFT_HOURS = 1

# A train counts as delayed on a day when its mean delay reaches the first value
# or its maximum delay reaches the second (minutes, both inclusive).
DELAYED_MEAN_MINUTES = 5
DELAYED_MAX_MINUTES = 10

# Scheduled trains per day used to estimate cancellations: Sunday, Saturday, other days.
EXPECTED_TRAINS_SUNDAY = 1899
EXPECTED_TRAINS_SATURDAY = 2280
EXPECTED_TRAINS_WEEKDAY = 2520

# Hours with more complaints than this feed the delay-versus-complaints scatter.
COMPLAINT_HOUR_THRESHOLD = 4

# Format of a board request's time, e.g. "Mon Jan 8 2024 08:05".
BOARD_REQUEST_DATE_FORMAT = "EEE MMM d yyyy"

# Board endpoints of the station-board service, in entry order (departures first).
BOARD_ENDPOINTS = ("departures", "arrivals")

# The delay forecast covers this many latest days; each train's history counts
# beside this many hours at the mean of all trains.
FORECAST_DAYS = 7
FORECAST_PRIOR_HOURS = 10

# Stored rain value that means "no measurement".
NO_MEASUREMENT = -999

# A mean delay from which an hour counts towards a delayed period (minutes, inclusive).
DELAYED_HOUR_MINUTES = 5

# Entries this late (minutes, inclusive) are part of a disruption, which a train
# carries on to its next late report within so many minutes.
DISRUPTED_MINUTES = 10
DISRUPTION_GAP_MINUTES = 30

# Complaints under one hashtag belong to one burst up to this gap (minutes, inclusive).
BURST_GAP_MINUTES = 10

# Complaints and polls at most so far apart are matched (minutes, inclusive).
MATCH_MINUTES = 30

# Word pairs found in this share of complaints are reported as typical of them.
COMPLAINT_PHRASE_SHARE = 0.001

# Size of a day's delay sketch: ranks are off by about 0.2 % of the reports (a few dozen kilobytes at most).
DELAY_SKETCH_SIZE = 2000

# A train is reported as stuck when its delay grows over this many successive polls.
STANDSTILL_POLLS = 3
