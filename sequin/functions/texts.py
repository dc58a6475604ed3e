"""Output line templates of the login, payment and line monitors.

These are the exact texts the monitors print, kept verbatim (including their Chinese
wording) so that alert consumers that match on them keep working.  Every ``%s``
receives an already rendered field, and a null field prints as ``null``.
"""

# Login monitor: alert for three consecutive failures (user, first ms, last ms).
LOGIN_ALERT = "🚨 安全告警: 用户[%s] 连续3次登录失败，时间范围：%s - %s，建议：账户可能被恶意攻击，建议锁定"

# Login monitor: audit line for a successful login (user, epoch ms).
LOGIN_SUCCESS = "✅ 正常登录: 用户[%s] 在 %s 成功登录"

# Payment monitor: audit line per transaction (clock, user, amount, type).
TRANSACTION_AUDIT = "💰 [%s] 交易事件: 用户[%s] 金额:%s 类型:%s"

# Payment monitor: large-transaction alert (clock, user, total, count).
TRANSACTION_ALERT = "🚨 [%s] 可疑交易告警: 用户[%s] 连续大额交易警告，总金额:%s，交易次数:%s，检测方式:基于处理时间检测"

# Payment monitor: quick pair notice (clock, bound in minutes).
QUICK_PATTERN = "⚡ [%s] 快速交易模式: 用户在%s分钟内进行了2笔大额交易"

# Payment monitor: high-frequency notice (clock, bound in minutes, event count).
HIGH_FREQUENCY = "📊 [%s] 高频交易模式: 用户在%s分钟内进行了%s笔交易"

# Line job: echo of a parsed pair, and the rendering of a one-stage match.
PAIR = "(%s,%s)"
MATCH_START = "Start: [%s]"

# Record texts: the records' own string forms.
LOGIN_RECORD = "LoginEvent{userId='%s', status='%s', timestamp=%s, ip='%s'}"
TRANSACTION_RECORD = "TransactionEvent{userId='%s', amount=%s, type='%s', systemTime=%s}"
TRACKING_RECORD = (
    "EventLog{time='%s', entryid='%s', event='%s', project='%s', type='%s', trackSign='%s', "
    "operationNname='%s', locationType='%s', isLogin='%s', platformName='%s', productCode='%s', "
    "positionFullName='%s'}"
)
