"""innkeep: lodging inventory and reservation analytics on Spark.

Chains own hotels, hotels own rooms and staff, guests hold bookings
(reservations) and rentings (stays actually taken).  Every job in this
package is a function from DataFrames to DataFrames, planned by Catalyst
and executed by Spark; requests that a web service would handle one at a
time are handled here as whole tables of requests.

Layout:

* ``innkeep.sources``    typed readers and writers of the stored tables,
                         request feeds, the legacy tab-separated dump and JDBC.
* ``innkeep.functions``  column expressions (date parsing, names, labels).
* ``innkeep.operators``  the data work: search, reports, admission,
                         mutations, lifecycle rules, integrity audits,
                         stay analytics, approximate statistics, models.
* ``innkeep.streaming``  the same decisions over request streams.
* ``innkeep.plans``      named jobs that read a folder of tables, run the
                         operators with their standard parameters and write
                         their outputs.
"""

__version__ = "0.1.0"
