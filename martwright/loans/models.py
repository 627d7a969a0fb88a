"""The five snapshot specs, in nightly refresh order."""

from martwright.loans.deferrals import DEFERRALS
from martwright.loans.deviations import DEVIATIONS
from martwright.loans.referees import REFEREES
from martwright.loans.remarks import REMARKS
from martwright.loans.scans import SCANS

SNAPSHOTS = (REMARKS, SCANS, DEFERRALS, DEVIATIONS, REFEREES)
