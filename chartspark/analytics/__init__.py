"""Views and reports over chart entries, implemented as DataFrame transformations."""
