"""Tables for landed records with no declared schema. The schema is inferred from all records, without sampling."""
