"""Reading feeds and warehouse tables, conforming feeds, and resumable writes."""
