"""DataFrame operators: detection, stagger windows, registry, alerts, reports."""
