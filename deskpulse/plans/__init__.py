"""Named jobs: each reads the service-desk tables from a folder and returns a DataFrame."""
