"""End-to-end jobs.  Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns its result as a DataFrame; side outputs (warehouse tables, reports,
quarantines, load state) go to a fresh folder below the session's shared work folder."""
