"""DataFrame transformations for cleaning, validation, analytics and reporting."""
