"""tourspark: tour-booking analytics as Spark DataFrame jobs.

Catalog search and classification, seat availability, pricing, tickets,
revenue and dashboard reports, audit trails, booking intake, the booking and
payment lifecycle and constraint-checked table maintenance, each written as
DataFrame operators over the domain tables, with Structured Streaming versions
of the jobs that follow an endless feed of requests.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
