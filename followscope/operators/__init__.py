"""DataFrame operators: snapshot cleaning, change derivation, accounts, reports."""
